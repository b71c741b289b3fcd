"""Licence texts and notices for the licence scanner's default catalog."""

from itertools import product

RIGHTS_RESERVED = "All rights reserved."

_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_MIT = f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

{_AS_IS}"""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted{}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""

_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear in
all copies"""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_GPL = """This program is free software: you can redistribute it and/or modify it under the terms of
the GNU General Public License as published by the Free Software Foundation, either version 3 of the
License, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU
General Public License for more details.

You should have received a copy of the GNU General Public License along with this program. If not,
see <https://www.gnu.org/licenses/>."""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

# Published licence texts and standard file headers, by SPDX identifier.
TEXTS = {
    "0BSD": _ISC.format(""),
    "Apache-2.0": _APACHE,
    "BSD-2-Clause": _BSD.format(""),
    "BSD-3-Clause": _BSD.format(_BSD_THIRD_CLAUSE),
    "GPL-3.0-or-later": _GPL,
    "ISC": _ISC.format(_ISC_CONDITION),
    "MIT": _MIT,
    "MPL-2.0": _MPL,
}

# Digests of the published texts of long licences, precomputed with license_scan.build_catalog.
# Licences with a "how to apply" appendix list the full text first, then common shortened variants.
DIGESTS = {
    "4ec945fe81dfb75c7d4dced438925b1a58e0772b4f70be5c1be469e538c04115": "Apache-2.0",
    "c5a8266adae50e6664952f941281a23090425126dff807ed438062b5605be5d3": "Apache-2.0",
    "01d01e418788becc506302a60717cea395be70b75dbb87976c0421eefe399bec": "Apache-2.0",
    "4892d279102b5b6bf6a667759715f89973fe02be48fa77255c8cae58dfc060ee": "Artistic-1.0-Perl",
    "02b42c1edd3a5e8a05bbe6c04278d77d18b4d93041d16ce3a0235ec044963a75": "CC0-1.0",
    "c37bf53bda53c8cf4bc4e078537ec77b48fe48067d5edbe6dbebd851f155ee76": "GFDL-1.2-only",
    "4e97e417765e25c86041f63be0e264bb10cbb9238b5effd3bd1bd080398aa310": "GFDL-1.3-only",
    "447ac892c60d1e70413dcc25f9214fc6f9124f7e845c171e12b519de60c1dcdf": "GPL-1.0-only",
    "03f9c957a0c5bd9c38ce2481807b158fc9492e33d9751d4d70f48899a3fdd908": "GPL-1.0-only",
    "6df95d1c943515aee69005a5356b7594bc22c5d0fd44ac49a76103240f8aafb3": "GPL-2.0-only",
    "c6ee5d1c36b25a46638a4eb93c916ab53d19ba642cd1316768b54df36a81ae70": "GPL-2.0-only",
    "ee2d8ae04714f4129f22d5b0399a4b5de919d156925ee31e1aa5ab355059c7d0": "GPL-3.0-only",
    "d337867d2e90806d1b843e8e139acea216fc3a7b7f98e9d6fdd9d0128f5cdd76": "GPL-3.0-only",
    "5df7f47b6d48d8eb1dc8ddf5e8a67226122ee6094161c04cfeb9a842e326260b": "LGPL-2.0-only",
    "5e6d84c3d9a79c18b6f74d9f7e3a07bded5c3fcc7cffa4f1dac28d2b99635226": "LGPL-2.0-only",
    "44b978ad3633b1f19fedfcf6daa70dbc070070a31d507ec05869db47c9354990": "LGPL-2.1-only",
    "ea5f678af5bf4917e8fb3ef4660b1b2889897d16ea48343ff42e5c966c0a193e": "LGPL-2.1-only",
    "9e369942608276ed2e294e88f1b0f850fa7a34933943411396e187f4e0cf6c39": "LGPL-3.0-only",
    "c96656478304d7215f817beef756829f127bd04348c026c753f391364b5e95f7": "MPL-1.1",
    "b920c2da7393176ce18e1a90741b58bd9832f7d4916eab5e43e7a52d37896e84": "MPL-2.0",
}

# Full name and versions of each GNU licence family.
_GNU = {
    "AGPL": ("GNU Affero General Public License", ["3.0"]),
    "GFDL": ("GNU Free Documentation License", ["1.2", "1.3"]),
    "GPL": ("GNU General Public License", ["1.0", "2.0", "3.0"]),
    "LGPL": ("GNU Lesser General Public License", ["2.0", "2.1", "3.0"]),
}


def _gnu_names() -> dict[str, list[str]]:
    names = {}
    for family, (title, versions) in _GNU.items():
        for version in versions:
            short_version = version.removesuffix(".0")
            aliases = [
                f"{title}, version {short_version}",
                f"{family}-{version}",
                f"{family}v{short_version}",
            ]
            names[f"{family}-{version}-only"] = aliases
            names[f"{family}-{version}-or-later"] = [
                f"{name} or later" for name in aliases
            ]
    return names


# Additional SPDX identifiers, recognized only in an SPDX-License-Identifier tag.
TAGGED_LICENSE_IDS = (
    """AFL-3.0 Apache-1.1 Artistic-1.0-Perl Artistic-2.0 BSD-4-Clause BSL-1.0 CC-BY-3.0
CC-BY-NC-ND-4.0 CC-BY-NC-SA-4.0 CC-BY-SA-3.0 CDDL-1.0 EPL-1.0 EPL-2.0 EUPL-1.2 MIT-0 MPL-1.1 MS-PL
ODbL-1.0 OFL-1.1 PostgreSQL PSF-2.0 WTFPL X11 Zlib""".split()
)

# Aliases used in licence notices, by SPDX identifier.
NAMES = {
    "0BSD": ["BSD Zero Clause"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "BSD-2-Clause": ["2-Clause BSD", "Simplified BSD"],
    "BSD-3-Clause": ["3-Clause BSD", "New BSD"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0 International"],
    "CC-BY-ND-4.0": ["Creative Commons Attribution-NoDerivatives 4.0 International"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "ISC": [],
    "MIT": ["MIT License (MIT)"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "Unlicense": [],
    **_gnu_names(),
}


def known_texts() -> list[tuple[str, str]]:
    """Return ``(license_id, text)`` pairs for the built-in licence texts and notices.

    Each full text is listed with and without a title and an "All rights reserved" line. Its first
    paragraph is also included if unique to that licence. One-line notices are generated from
    common phrases.
    """
    entries = [("LicenseRef-All-Rights-Reserved", RIGHTS_RESERVED)]
    entries += [
        (license_id, f"SPDX-License-Identifier: {license_id}")
        for license_id in TAGGED_LICENSE_IDS
    ]
    subjects = [
        "",
        *(
            f"This {noun} is"
            for noun in ("work", "file", "project", "software", "code")
        ),
    ]
    verbs = ["licensed under", "released under", "distributed under", "available under"]
    phrases = [
        "SPDX-License-Identifier:",
        "License:",
        *map(" ".join, product(subjects, verbs)),
    ]
    first_paragraphs = [text.partition("\n\n")[0] for text in TEXTS.values()]
    for license_id, aliases in NAMES.items():
        # Skip "a" for the GPL: once spaces are stripped, "a GPL" would collide with "AGPL".
        articles = ["", "the"] if license_id.startswith("GPL") else ["", "the", "a"]
        titles = [
            *map(" ".join, product(articles, [license_id, *aliases], ["", "License"]))
        ]
        entries += [
            (license_id, " ".join(notice)) for notice in product(phrases, titles)
        ]
        if text := TEXTS.get(license_id):
            text_variants = product(["", *titles], ["", RIGHTS_RESERVED], [text])
            entries += [(license_id, "\n".join(parts)) for parts in text_variants]
            if (
                first_paragraphs.count(first_paragraph := text.partition("\n\n")[0])
                == 1
            ):
                entries.append((license_id, first_paragraph))
    return entries
