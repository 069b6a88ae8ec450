"""Templates for detecting common public licenses: one-line notices, standard headers and short license texts."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A reference text for a license, named by its SPDX identifier where one exists."""

    license: str
    category: str
    text: str


# Maps each license ID to its category and the aliases used in one-line notices.
LICENSES = {
    "MIT": ("permissive", ["the MIT License"]),
    "ISC": ("permissive", ["the ISC License"]),
    "BSD-2-Clause": (
        "permissive",
        ["the BSD 2-Clause License", "the Simplified BSD License"],
    ),
    "BSD-3-Clause": ("permissive", ["the BSD 3-Clause License", "the New BSD License"]),
    "Apache-2.0": (
        "permissive",
        ["the Apache License, Version 2.0", "the Apache 2.0 License", "Apache-2.0"],
    ),
    "CC-BY-4.0": (
        "permissive",
        ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License"],
    ),
    "MPL-2.0": ("copyleft", ["the Mozilla Public License, Version 2.0", "MPL 2.0"]),
    "GPL-2.0": ("copyleft", ["the GNU General Public License, version 2", "the GPLv2"]),
    "GPL-3.0": ("copyleft", ["the GNU General Public License, version 3", "the GPLv3"]),
    "LGPL-2.1": ("copyleft", ["the GNU Lesser General Public License, version 2.1"]),
    "LGPL-3.0": (
        "copyleft",
        ["the GNU Lesser General Public License, version 3", "the LGPLv3"],
    ),
    "AGPL-3.0": (
        "copyleft",
        ["the GNU Affero General Public License, version 3", "the AGPLv3"],
    ),
    "CC-BY-SA-4.0": (
        "copyleft",
        [
            "CC BY-SA 4.0",
            "a Creative Commons Attribution-ShareAlike 4.0 International License",
        ],
    ),
    "CC-BY-NC-4.0": (
        "restricted",
        [
            "CC BY-NC 4.0",
            "a Creative Commons Attribution-NonCommercial 4.0 International License",
        ],
    ),
    "CC-BY-ND-4.0": (
        "restricted",
        [
            "CC BY-ND 4.0",
            "a Creative Commons Attribution-NoDerivatives 4.0 International License",
        ],
    ),
    "CC-BY-NC-SA-4.0": (
        "restricted",
        [
            "CC BY-NC-SA 4.0",
            "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        ],
    ),
    "CC-BY-NC-ND-4.0": (
        "restricted",
        [
            "CC BY-NC-ND 4.0",
            "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
        ],
    ),
    "All-Rights-Reserved": ("restricted", []),
    "CC0-1.0": ("public_domain", ["CC0 1.0", "CC0 1.0 Universal"]),
    "Unlicense": ("public_domain", ["the Unlicense"]),
}

# Format strings for one-line license notices.
NOTICE_FORMATS = (
    "Licensed under {}",
    "Released under {}",
    "Distributed under {}",
    "This work is licensed under {}",
    "This project is licensed under {}",
)

# Verbatim license text, split into paragraphs.
_MIT = (
    """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation
    the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
    to permit persons to whom the Software is furnished to do so, subject to the following conditions:""",
    """The above copyright notice and this permission notice shall be included in all copies or substantial portions
    of the Software.""",
    """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
    TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
    AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
    CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
    IN THE SOFTWARE.""",
)
_ISC = (
    """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies.""",
)
_BSD_TERMS = (
    """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met:""",
    """1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
    following disclaimer.""",
    """2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
    following disclaimer in the documentation and/or other materials provided with the distribution.""",
)
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written permission."""
_APACHE = (
    """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
    with the License. You may obtain a copy of the License at""",
    """Unless required by applicable law or agreed to in writing, software distributed under the License is
    distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the
    License for the specific language governing permissions and limitations under the License.""",
)
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public
    License as published by the Free Software Foundation, either version {} of the License, or (at your option) any
    later version."""

# Longer license texts. The first paragraph of each is enough to identify the license.
LICENSE_TEXTS = (
    ("MIT", _MIT),
    ("ISC", _ISC),
    ("BSD-2-Clause", _BSD_TERMS),
    ("BSD-3-Clause", (_BSD_THIRD_CLAUSE,)),
    ("BSD-3-Clause", (" ".join([*_BSD_TERMS, _BSD_THIRD_CLAUSE]),)),
    ("Apache-2.0", _APACHE),
    (
        "MPL-2.0",
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ),
    ),
    ("GPL-2.0", (_GNU.format("General", "2"),)),
    ("GPL-3.0", (_GNU.format("General", "3"),)),
    ("LGPL-2.1", (_GNU.format("Lesser General", "2.1"),)),
    ("LGPL-3.0", (_GNU.format("Lesser General", "3"),)),
    ("AGPL-3.0", (_GNU.format("Affero General", "3"),)),
    ("All-Rights-Reserved", ("All rights reserved.",)),
    (
        "Unlicense",
        ("This is free and unencumbered software released into the public domain.",),
    ),
)


def standard_templates() -> list[LicenseTemplate]:
    """Build the default templates: one-line notices, SPDX tags, and each longer text and its first paragraph."""
    texts = [
        (name, text)
        for name, paragraphs in LICENSE_TEXTS
        for text in dict.fromkeys([paragraphs[0], "\n\n".join(paragraphs)])
    ]
    for name, (_, aliases) in LICENSES.items():
        texts += [
            (name, notice_format.format(alias))
            for alias in aliases
            for notice_format in NOTICE_FORMATS
        ]
        texts += [(name, f"SPDX-License-Identifier: {name}")] if aliases else []
    return [LicenseTemplate(name, LICENSES[name][0], text) for name, text in texts]
