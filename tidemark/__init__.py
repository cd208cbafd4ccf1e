"""Event-time ML features, feature store maintenance and late-data audits on PySpark."""
