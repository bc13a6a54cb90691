"""Built-in catalog of public licenses, standard headers and one-line notices.

Licenses are keyed by SPDX identifier. Long licenses are stored in ``license_files`` exactly as
published upstream. To support another license, add a text file there named after its identifier.
"""

from __future__ import annotations

from collections.abc import Iterator
from importlib.resources import files
from itertools import product

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted"""

ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear in
all copies"""

ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

BSD_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from this software without specific
prior written permission."""

BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at"""

GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU General Public License as published by the Free Software Foundation, either version
{version} of the License, or (at your option) any later version."""

# License ID -> (text, commonly used titles).
LICENSE_TEXTS = {
    "0BSD": (f"{ISC_GRANT}.\n\n{ISC_DISCLAIMER}", ["BSD Zero Clause License"]),
    "Apache-2.0": (APACHE_HEADER, []),
    "BSD-2-Clause": (f"{BSD_CONDITIONS}\n\n{BSD_DISCLAIMER}", ["BSD 2-Clause License"]),
    "BSD-3-Clause": (
        f"{BSD_CONDITIONS}\n\n{BSD_NO_ENDORSEMENT}\n\n{BSD_DISCLAIMER}",
        ["BSD 3-Clause License"],
    ),
    "GPL-2.0-or-later": (GPL_HEADER.format(version=2), []),
    "GPL-3.0-or-later": (GPL_HEADER.format(version=3), []),
    "ISC": (f"{ISC_GRANT}{ISC_CONDITION}.\n\n{ISC_DISCLAIMER}", ["ISC License"]),
    "LicenseRef-All-Rights-Reserved": ("All rights reserved.", []),
    "MIT": (MIT, ["MIT License", "The MIT License", "The MIT License (MIT)"]),
}

# License name aliases and sentence fragments used to generate one-line notices.
LICENSE_NAMES = {
    "AGPL-3.0": [
        "GNU Affero General Public License, version 3",
        "GNU AGPLv3",
        "AGPL 3.0",
    ],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International"],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International",
    ],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0"],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International",
    ],
    "CC0-1.0": ["CC0", "CC0 1.0", "CC0 1.0 Universal"],
    "GPL-2.0": [
        "GNU General Public License, version 2",
        "GNU GPLv2",
        "GPLv2",
        "GPL 2.0",
    ],
    "GPL-3.0": [
        "GNU General Public License, version 3",
        "GNU GPLv3",
        "GPLv3",
        "GPL 3.0",
    ],
    "ISC": ["ISC"],
    "LGPL-2.1": [
        "GNU Lesser General Public License, version 2.1",
        "GNU LGPLv2.1",
        "LGPL 2.1",
    ],
    "LGPL-3.0": [
        "GNU Lesser General Public License, version 3",
        "GNU LGPLv3",
        "LGPL 3.0",
    ],
    "MIT": ["MIT"],
    "MPL-2.0": [
        "Mozilla Public License, version 2.0",
        "Mozilla Public License 2.0",
        "MPL 2.0",
    ],
}
NOTICE_SUBJECTS = ("", "This work is", "This project is", "This software is")
NOTICE_VERBS = ("licensed", "released", "distributed")
NOTICE_NAME_TEMPLATES = ("{}", "the {}", "the {} License", "a {} License")

# Copies of long licenses often omit the text before the first marker or after the second.
PREAMBLE = "Preamble"
END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def load_long_license_texts() -> dict[str, str]:
    """Load the full text of each bundled license file, keyed by license ID."""
    paths = files(__package__).joinpath("license_files").iterdir()
    return dict(
        sorted(
            (path.name.removesuffix(".txt"), path.read_text("utf-8")) for path in paths
        )
    )


def iter_license_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(license_id, text)`` for every license text variant and notice."""
    for license_id, (text, titles) in LICENSE_TEXTS.items():
        for title in ("", *titles):
            yield license_id, f"{title}\n\n{text}"
    for license_id, text in load_long_license_texts().items():
        for variant in dict.fromkeys([text, "".join(text.partition(END_OF_TERMS)[:2])]):
            for start in {0, max(variant.find(PREAMBLE), 0)}:
                yield license_id, variant[start:]
    for name in sorted({*LICENSE_TEXTS, *LICENSE_NAMES, *load_long_license_texts()}):
        allows_suffix = (
            name.partition("-")[0].endswith(("GPL", "GFDL")) and name[-1].isdigit()
        )
        for license_id in (
            (name, f"{name}-only", f"{name}-or-later") if allows_suffix else (name,)
        ):
            yield license_id, f"SPDX-License-Identifier: {license_id}"
    for license_id, names in LICENSE_NAMES.items():
        for subject, verb, template, name in product(
            NOTICE_SUBJECTS, NOTICE_VERBS, NOTICE_NAME_TEMPLATES, names
        ):
            yield license_id, f"{subject} {verb} under {template.format(name)}."
