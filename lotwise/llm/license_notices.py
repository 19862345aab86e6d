"""Reference notice texts for license detection."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseNotice:
    """A notice's ``wording`` and license ``label``. ``key_phrases`` (default: the full wording) must match exactly."""

    label: str
    wording: str
    key_phrases: tuple[str, ...] = ()


# Generic mentions of a license or of reserved rights.
MENTIONS = (
    LicenseNotice("cc-by", "CC BY"),
    LicenseNotice("gpl", "General Public License"),
    LicenseNotice("reserved", "All rights reserved"),
)

# Standard notices and opening sentences of common public licenses, with labels based on their SPDX identifiers.
NOTICES = (
    LicenseNotice(
        "agpl",
        "under the terms of the GNU Affero General Public License",
        ("Affero General Public License",),
    ),
    LicenseNotice(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache", "2.0"),
    ),
    LicenseNotice("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    LicenseNotice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseNotice("cc-by-4.0", "CC BY 4.0"),
    LicenseNotice(
        "cc-by-4.0",
        "Creative Commons Attribution 4.0 International License",
        ("Attribution 4.0",),
    ),
    LicenseNotice("cc-by-nc", "CC BY-NC"),
    LicenseNotice("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseNotice("cc-by-nd", "CC BY-ND"),
    LicenseNotice("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    LicenseNotice("cc-by-sa", "CC BY-SA"),
    LicenseNotice("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseNotice("cc0-1.0", "CC0 1.0 Universal", ("CC0 1.0",)),
    LicenseNotice(
        "gpl-2.0",
        "licensed under the GNU General Public License, version 2",
        ("GNU General Public", "version 2"),
    ),
    LicenseNotice(
        "gpl-2.0",
        "GNU General Public License as published by the Free Software Foundation; either version 2 of the License",
        ("GNU General Public", "version 2"),
    ),
    LicenseNotice("gpl-2.0", "SPDX-License-Identifier: GPL-2.0"),
    LicenseNotice(
        "gpl-3.0",
        "licensed under the GNU General Public License, version 3",
        ("GNU General Public", "version 3"),
    ),
    LicenseNotice(
        "gpl-3.0",
        "GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
        ("GNU General Public", "version 3"),
    ),
    LicenseNotice("gpl-3.0", "SPDX-License-Identifier: GPL-3.0"),
    LicenseNotice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted",
        ("for any purpose", "with or without fee"),
    ),
    LicenseNotice(
        "lgpl",
        "under the terms of the GNU Lesser General Public License",
        ("Lesser General Public License",),
    ),
    LicenseNotice("mit", "Released under the MIT License", ("under", "MIT")),
    LicenseNotice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
        ("hereby granted", "free of charge"),
    ),
    LicenseNotice("mit", "SPDX-License-Identifier: MIT"),
    LicenseNotice(
        "mpl-2.0",
        "subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public", "2.0"),
    ),
    LicenseNotice(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered", "public domain"),
    ),
)
