"""Phrase and standard notice templates used for licence detection."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Reference text for a licence `label`. A match requires a word-level similarity of at least `min_score`."""

    label: str
    text: str
    min_score: float = 0.8


# Licence names, which must match word for word.
BASE_PHRASES = (
    LicenseTemplate("mit", "MIT License", 1.0),
    LicenseTemplate("apache", "Apache License", 1.0),
    LicenseTemplate("gpl", "General Public License", 1.0),
)

# Excerpts from public licence texts, and the notices recommended by their publishers.
NOTICES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    LicenseTemplate(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
    ),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    LicenseTemplate("lgpl", "GNU Lesser General Public License", 1.0),
    LicenseTemplate("agpl", "GNU Affero General Public License", 1.0),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    LicenseTemplate(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate("cc0", "CC0 1.0 Universal", 1.0),
    LicenseTemplate("cc-by", "CC BY 4.0", 1.0),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0", 1.0),
    LicenseTemplate("cc-by-sa", "CC BY-SA", 1.0),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike", 1.0),
    LicenseTemplate("cc-by-nc", "CC BY-NC", 1.0),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial", 1.0),
    LicenseTemplate("rights-reserved", "All rights reserved", 1.0),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT", 1.0),
    LicenseTemplate("apache", "SPDX-License-Identifier: Apache", 1.0),
    LicenseTemplate("gpl", "SPDX-License-Identifier: GPL", 1.0),
    LicenseTemplate("bsd", "SPDX-License-Identifier: BSD", 1.0),
)

TEMPLATES = BASE_PHRASES + NOTICES
