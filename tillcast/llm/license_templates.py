"""Templates for common license notices, labelled with SPDX identifiers."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text for a license notice.

    A match must contain all ``key_words``, which distinguish the license from similar ones.
    """

    license: str
    text: str
    key_words: str = ""


def _build_gnu_templates(
    spdx_id: str, name: str, version: str
) -> list[LicenseTemplate]:
    """Build the one-line notice and file header templates for a GNU license."""
    header = (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        f"of the GNU {name} Public License as published by the Free Software Foundation, either "
        f"version {version} of the License, or (at your option) any later version."
    )
    short_notice = (
        f"This work is licensed under the GNU {name} Public License, version {version}."
    )
    return [
        LicenseTemplate(spdx_id, text, f"GNU {name} {version}")
        for text in (short_notice, header)
    ]


def _build_creative_commons_templates(code: str, name: str) -> list[LicenseTemplate]:
    """Build the short and full notice templates for a Creative Commons 4.0 license."""
    full_notice = f"This work is licensed under a Creative Commons {name} 4.0 International License."
    return [
        LicenseTemplate(
            f"CC-{code}-4.0", f"Licensed under CC {code} 4.0.", f"CC {code} 4"
        ),
        LicenseTemplate(f"CC-{code}-4.0", full_notice, f"{name} 4"),
    ]


# The templates cover one-line statements, standard license notices and grant clauses.
_BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: 1. Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
TEMPLATES = (
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "All rights reserved.", "all rights reserved"
    ),
    LicenseTemplate("MIT", "Released under the MIT License.", "MIT"),
    LicenseTemplate(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions: "
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    LicenseTemplate(
        "Apache-2.0", "Licensed under the Apache License, Version 2.0.", "Apache 2"
    ),
    LicenseTemplate(
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
        "Apache 2",
    ),
    LicenseTemplate("BSD-2-Clause", _BSD_CLAUSES),
    LicenseTemplate(
        "BSD-3-Clause",
        f"{_BSD_CLAUSES} 3. Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission.",
        "endorse promote",
    ),
    LicenseTemplate(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    LicenseTemplate(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Mozilla 2",
    ),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
        "unencumbered",
    ),
    LicenseTemplate("CC0-1.0", "This work is marked with CC0 1.0 Universal.", "CC0"),
    *_build_gnu_templates("GPL-2.0", "General", "2"),
    *_build_gnu_templates("GPL-3.0", "General", "3"),
    *_build_gnu_templates("LGPL-2.1", "Lesser General", "2.1"),
    *_build_gnu_templates("LGPL-3.0", "Lesser General", "3"),
    *_build_gnu_templates("AGPL-3.0", "Affero General", "3"),
    *_build_creative_commons_templates("BY", "Attribution"),
    *_build_creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    *_build_creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    *_build_creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    *_build_creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    *_build_creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
)
