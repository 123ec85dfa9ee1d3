"""Text templates for license detection."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license notice and the key phrases a match must contain verbatim (by default, the entire text)."""

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


BASE_TEMPLATES = (
    LicenseTemplate("mit", "under the MIT License"),
    LicenseTemplate("apache-2", "Apache License, Version 2"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
)

# Common names of public licenses, and the opening words of their standard notices.
TEMPLATES = (
    *BASE_TEMPLATES,
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        ' associated documentation files (the "Software"), to deal in the Software without restriction',
        ("permission is hereby granted", "without restriction"),
    ),
    LicenseTemplate("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate("apache-2", "Apache License 2.0"),
    LicenseTemplate("apache-2", "www.apache.org/licenses/LICENSE-2.0"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    *(
        LicenseTemplate(
            f"gpl-{version}", f"GNU General Public License, version {version}"
        )
        for version in (2, 3)
    ),
    *(
        LicenseTemplate(f"gpl-{version}", f"SPDX-License-Identifier: GPL-{version}.0")
        for version in (2, 3)
    ),
    *(
        LicenseTemplate(
            label,
            f"you can redistribute it and/or modify it under the terms of the {name} as published by the"
            f" Free Software Foundation, either version {version} of the License",
            (name, f"version {version} of"),
        )
        for label, name, version in (
            ("gpl-2", "GNU General Public License", "2"),
            ("gpl-3", "GNU General Public License", "3"),
            ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
            ("lgpl-3", "GNU Lesser General Public License", "3"),
            ("agpl-3", "GNU Affero General Public License", "3"),
        )
    ),
    LicenseTemplate("mpl-2", "Mozilla Public License, Version 2.0"),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted"
        " provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without"
        " fee is hereby granted",
        ("for any purpose", "is hereby granted"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)
