"""Re-export the helpers that corpus operators use to stage intermediate tables in shared storage."""

from tidemark.staging import stage, stage_step

__all__ = ["stage", "stage_step"]
