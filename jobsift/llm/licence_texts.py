"""Texts of known licences and of usual notices, with their SPDX names.

Long licences are kept as their publishers' files in ``licence_data/texts``, named by SPDX;
``licence_data/names.txt`` lists every SPDX name. The text of a GNU licence is the same for
"only" and "or later" and counts as "only"; notices tell the two apart.
"""

from __future__ import annotations

import re
from importlib.resources import files

#: Spellings that licence matching treats as equal: variant -> spelling used for digests.
SPELLINGS = {
    "licence": "license", "licenced": "licensed", "sublicence": "sublicense", "sub license": "sublicense",
    "acknowledgement": "acknowledgment", "authorisation": "authorization", "organisation": "organization",
    "favour": "favor", "merchantibility": "merchantability", "non infringement": "noninfringement",
    "non commercial": "noncommercial", "per cent": "percent", "copyright owner": "copyright holder",
    "v 2": "version 2", "v2": "version 2", "v3": "version 3", "https": "http",
}

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted"""
_ISC_TERMS = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION
WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""
_BSD_TERMS = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

#: Short licences, which don't begin with their own name.
_UNTITLED = [
    ("MIT", _MIT),
    ("ISC", f"{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.\n\n{_ISC_TERMS}"),
    ("0BSD", f"{_ISC_GRANT}.\n\n{_ISC_TERMS}"),
    ("BSD-2-Clause", f"{_BSD_START}\n\n{_BSD_TERMS}"),
    ("BSD-3-Clause", f"{_BSD_START}\n\n{_BSD_NAMES}\n\n{_BSD_TERMS}"),
]

#: Title lines that licence files put before those texts.
_TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)", "The ISC License (ISC)"],
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD", "Zero-Clause BSD License", "BSD Zero Clause License (0BSD)"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", "The 2-Clause BSD License", "Simplified BSD License",
                     'BSD 2-Clause "Simplified" License', "BSD License", "The BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", "The 3-Clause BSD License", "New BSD License",
                     'BSD 3-Clause "New" or "Revised" License', "Modified BSD License", "BSD License", "The BSD License"],
}

_GNU_HEADER = """This {program} is free software: you can redistribute it and/or modify it under the terms of the
GNU {name} as published by the Free Software Foundation{version}.

This {program} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details.

You should have received a copy of the GNU {name} along with this {program}. If not, see
<http://www.gnu.org/licenses/>."""
_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

#: GNU licences: name, short name, versions.
_GNU = [("General Public License", "GPL", ["1", "2", "3"]), ("Lesser General Public License", "LGPL", ["2.1", "3"]),
        ("Library General Public License", "LGPL", ["2"]), ("Affero General Public License", "AGPL", ["3"])]
_CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
                     "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                     "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

#: What one-line notices call a licence.
_SPOKEN = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache 2.0"],
    "MIT": ["MIT License", "MIT"],
    "ISC": ["ISC License"],
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "MPL-1.1": ["Mozilla Public License 1.1", "Mozilla Public License, version 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0", "MPL 2.0"],
    "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License, version 1.0", "EPL 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License, version 2.0", "EPL 2.0"],
    "BSL-1.0": ["Boost Software License 1.0", "Boost Software License, Version 1.0"],
    "OFL-1.1": ["SIL Open Font License 1.1", "SIL Open Font License, Version 1.1"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "Creative Commons CC0 1.0 Universal"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["zlib License"],
}
_GRANTS = ["Licensed under", "Released under", "Distributed under", "Available under", "This work is licensed under",
           "This project is licensed under", "This software is licensed under", "This file is licensed under"]


def _gnu_notices() -> tuple[dict[str, list[str]], list[tuple[str, str]]]:
    """What notices call each GNU licence, and the headers of files under it."""
    spoken, headers = {}, []
    for name, short, versions in _GNU:
        for v in versions:
            spdx = f"{short}-{v if '.' in v else v + '.0'}"
            calls = [f"{p}{n}{by}{w}" for p in ("GNU ", "") for n in (name, short) for by in (" version ", " v", " ")
                     for w in dict.fromkeys([v, v if "." in v else v + ".0"])] + [f"{short}v{v}", f"GNU {short}v{v}"]
            spoken.setdefault(f"{spdx}-only", []).extend(calls)
            spoken.setdefault(f"{spdx}-or-later", []).extend(
                c + later for c in calls for later in (" or later", " or any later version", " or (at your option) any later version"))
            headers += [(f"{spdx}-{end}", _GNU_HEADER.format(program=program, name=name, version=version))
                        for program in ("program", "library", "software")
                        for end, version in (("only", f", version {v} of the License"), ("only", f", version {v}"),
                                             ("or-later", f", either version {v} of the License, or (at your option) any later version"))]
    return spoken, headers


def _one_line_notices(spoken: dict[str, list[str]]) -> list[tuple[str, str]]:
    out = [(spdx, f"{grant} {article}{call}") for spdx, calls in spoken.items() for call in calls
           for grant in _GRANTS for article in ("the ", "")]
    for terms, words in _CREATIVE_COMMONS.items():
        for v, place in (("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
            full = f"Creative Commons {words} {v}"
            calls = [f"CC {terms} {v}", f"CC-{terms} {v}", *[f"{article}{full}{end}" for article in ("a ", "the ", "")
                                                            for end in ("", " License", f" {place}", f" {place} License")]]
            out += [(f"CC-{terms}-{v}", f"{grant} {call}") for call in dict.fromkeys(calls) for grant in _GRANTS]
    return out


def _whole_licences() -> list[tuple[str, str]]:
    """Long licences, with and without the advice after their terms, and with each address
    that the Free Software Foundation has had."""
    address = re.compile(r"51 Franklin St(?:reet)?, Fifth Floor, Boston,? MA\s+02110-1301,?\s+USA")
    out = []
    for file in sorted((files("jobsift.llm") / "licence_data" / "texts").iterdir(), key=lambda f: f.name):
        text, name = file.read_text(encoding="utf-8"), file.name.removesuffix(".txt")
        terms, end, advice = text.partition("END OF TERMS AND CONDITIONS")
        for form in [text, terms + end, terms] if advice else [text]:
            out.append((name, form))
            if address.search(form):
                out += [(name, address.sub(a, form)) for a in (
                    "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
                    "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "59 Temple Place - Suite 330, Boston, MA 02111-1307, USA",
                    "675 Mass Ave, Cambridge, MA 02139, USA")]
    return out + [("Zlib", "zlib License\n\n" + t) for n, t in out if n == "Zlib"]


def _identifier_lines() -> list[tuple[str, str]]:
    """One line per SPDX name; a GNU name without an ending is the older form of "only"."""
    names = (files("jobsift.llm") / "licence_data" / "names.txt").read_text(encoding="utf-8").split()
    return [(f"{n}-only" if f"{n}-only" in names else n, f"SPDX-License-Identifier: {n}") for n in names]


_GNU_SPOKEN, _GNU_HEADERS = _gnu_notices()

KNOWN = [
    *_UNTITLED,
    *[(name, f"{title}\n\n{text}") for name, text in _UNTITLED for title in _TITLES[name]],
    *_whole_licences(),
    ("Apache-2.0", _APACHE_HEADER),
    ("MPL-2.0", _MPL_HEADER),
    *_GNU_HEADERS,
    *_one_line_notices(_SPOKEN | _GNU_SPOKEN),
    *_identifier_lines(),
]
