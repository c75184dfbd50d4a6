"""Licence texts and notices known to the licence scan, by SPDX identifier.

Long licences are files in ``license_files``. Copies of one licence differ in
their title, in what follows the terms, and in the address of the publisher, so
each is listed in its usual forms. Notices are made of the names that a licence
goes by; the scan takes all phrases that announce one for "Licensed under".
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib.resources import files
from itertools import product

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so"""

_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""

_ISC_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER
IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""

_BSD_AS_IS = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_UNLICENSE = f"""This is free and unencumbered software released into the public domain.
Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as
a compiled binary, for any purpose, commercial or non-commercial, and by any means.
In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and all copyright
interest in the software to the public domain. We make this dedication for the benefit of the public at large and to the
detriment of our heirs and successors. We intend this dedication to be an overt act of relinquishment in perpetuity of all
present and future rights to this software under copyright law.
{_AS_IS.replace(" OR COPYRIGHT HOLDERS", "")}
For more information, please refer to <https://unlicense.org>"""

_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
liable for any damages arising from the use of this software.
Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it
and redistribute it freely, subject to the following restrictions:
1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If you
use this software in a product, an acknowledgment in the product documentation would be appreciated but is not required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.
3. This notice may not be removed or altered from any source distribution."""

_MIT = f"""{_MIT_GRANT}, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
{_AS_IS}"""
_ISC = f"""{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.
{_ISC_AS_IS}"""
_BSD_2, _BSD_3 = f"{_BSD_GRANT}\n{_BSD_AS_IS}", f"{_BSD_GRANT}\n{_BSD_NAMES}\n{_BSD_AS_IS}"
_BSD_REGENTS = (_BSD_3.replace("name of the copyright holder", "name of the University")
                .replace("COPYRIGHT HOLDERS AND", "REGENTS AND").replace("COPYRIGHT HOLDER OR", "REGENTS OR"))

# (licence, text, titles that copies carry; most also circulate without one)
_SHORT = [
    ("MIT", _MIT, ["MIT License", "", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)"]),
    ("ISC", _ISC, ["ISC License", "", "The ISC License", "ISC License (ISC)"]),
    ("0BSD", f"{_ISC_GRANT}.\n{_ISC_AS_IS}", ["", "BSD Zero Clause License", "Zero-Clause BSD", "BSD Zero Clause License (0BSD)"]),
    ("BSD-2-Clause", _BSD_2, ["", "BSD 2-Clause License", "The BSD 2-Clause License", "Simplified BSD License", "BSD License"]),
    *[("BSD-3-Clause", text, ["", "BSD 3-Clause License", "The BSD 3-Clause License", "New BSD License", "BSD License"])
      for text in (_BSD_3, _BSD_REGENTS)],
    ("Unlicense", _UNLICENSE, ["", "The Unlicense", "Unlicense"]),
    ("Zlib", _ZLIB, ["", "zlib License", "The zlib License"]),
]

# (licence, phrases at which copies without the full heading begin, phrases before which shortened copies end)
_GNU = (["Everyone is permitted", "Preamble"], ["END OF TERMS AND CONDITIONS", "How to Apply These Terms"])
_LONG = [
    ("Apache-2.0", ["TERMS AND CONDITIONS FOR USE", "1. Definitions."], ["END OF TERMS AND CONDITIONS", "APPENDIX:"]),
    ("GPL-1.0-only", _GNU[0], [*_GNU[1], "Appendix: How to"]),
    ("GPL-2.0-only", *_GNU),
    ("GPL-3.0-only", *_GNU),
    ("LGPL-2.0-only", *_GNU),
    ("LGPL-2.1-only", *_GNU),
    ("LGPL-3.0-only", ["Everyone is permitted", "This version of the GNU Lesser"], []),
    ("GFDL-1.2-only", ["Everyone is permitted", "0. PREAMBLE"], ["ADDENDUM:"]),
    ("GFDL-1.3-only", ["Everyone is permitted", "0. PREAMBLE"], ["ADDENDUM:"]),
    ("MPL-1.1", ["1. Definitions."], ["EXHIBIT A"]),
    ("MPL-2.0", ["1. Definitions"], ["Exhibit A - ", "Exhibit B - "]),
    ("CC0-1.0", ["CC0 1.0 Universal", "Statement of Purpose"], []),
    ("BSL-1.0", ["Permission is hereby granted"], []),
]

# The publisher of the GNU licences moved; its latest copies name web pages instead, and another person in their example.
_ADDRESS = r"51\s+Franklin\s+St(?:reet)?,\s+Fifth\s+Floor,\s+Boston,?\s+MA\s+02110-1301,?\s+USA"
_ADDRESSES = ["51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
              "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "675 Mass Ave, Cambridge, MA 02139, USA"]


def _printings(text: str) -> Iterator[str]:
    """A licence with each address that its publisher had."""
    yield text
    if re.search(_ADDRESS, text):
        for address in _ADDRESSES:
            yield re.sub(_ADDRESS, address, text)
        online = re.sub(r"write\s+to\s+the\s+Free\s+Software\s+Foundation,\s+Inc.,\s+" + _ADDRESS, "see <https://www.gnu.org/licenses/>", text)
        yield re.sub(_ADDRESS, "<https://fsf.org/>", online).replace("Ty Coon", "Moe Ghoul")


def _long_licenses() -> Iterator[tuple[str, str]]:
    for license, starts, ends in _LONG:
        text = files(__package__).joinpath("license_files", f"{license}.txt").read_text(encoding="utf-8")
        for printed in _printings(text):
            for start, end in product([0, *map(printed.index, starts)], [len(printed), *map(printed.rindex, ends)]):
                yield license, printed[start:end]
                if license == "GPL-2.0-only":  # its first printings call the Lesser licence by its old name
                    yield license, printed[start:end].replace("GNU Lesser", "GNU Library")
        if license == "Apache-2.0":  # with the notice of the appendix, but without its instructions
            yield license, text[:text.index("APPENDIX:")] + text[text.index("   Copyright [yyyy]"):]


# Names that notices use, by licence.
_NAMES = {
    "MIT": ["MIT License", "MIT"],
    "ISC": ["ISC License", "ISC"],
    "0BSD": ["Zero-Clause BSD License", "BSD Zero Clause License", "0BSD License", "0BSD"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "BSD-3-Clause"],
    "Apache-2.0": ["Apache License, Version 2.0", 'Apache License, Version 2.0 (the "License")', "Apache License 2.0", "Apache License v2.0",
                   "Apache 2.0 License", "Apache-2.0"],
    "MPL-1.1": ["Mozilla Public License, version 1.1", "Mozilla Public License 1.1", "MPL-1.1"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal", "CC0"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0", "BSL-1.0"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["zlib License", "Zlib"],
}
for _kind, _name in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
                     ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]:
    _NAMES[f"CC-{_kind}-4.0"] = [f"CC {_kind} 4.0", f"CC {_kind} 4.0 License", f"Creative Commons {_name} 4.0 International License",
                                 f"Creative Commons {_name} 4.0 International", f"Creative Commons {_name} 4.0 License"]
for _short, _name, _versions in [("GPL", "General Public License", ["1", "2", "3"]), ("LGPL", "Lesser General Public License", ["2.1", "3"]),
                                 ("AGPL", "Affero General Public License", ["3"]), ("GFDL", "Free Documentation License", ["1.2", "1.3"])]:
    for _version, (_which, _later) in product(_versions, [("only", ["", " only"]), ("or-later", [" or later", ", or any later version", " or (at your option) any later version"])]):
        _full = _version if "." in _version else f"{_version}.0"
        _NAMES[f"{_short}-{_full}-{_which}"] = [f"{_short}-{_full}-{_which}"] + [
            f"{name}{later}" for later in _later
            for number in dict.fromkeys([_version, _full])
            for name in (f"GNU {_name}, version {number}", f"GNU {_name} v{number}", f"GNU {_name} {number}", f"GNU {_short} version {number}",
                         f"GNU {_short} v{number}", f"{_short} version {number}", f"{_short} v{number}", f"{_short} {number}")]

def _notices() -> Iterator[tuple[str, str]]:
    for license, names in _NAMES.items():
        yield from ((license, f"Licensed under {name}") for name in names)
    mozilla = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    reach = "If a copy of the MPL was not distributed with this file, You can obtain one at"
    yield from (("MPL-2.0", text) for text in (mozilla, f"{mozilla} {reach} http://mozilla.org/MPL/2.0/.", f"{mozilla} {reach} http://www.mozilla.org/MPL/2.0/.",
                                               "License, v. 2.0. If a copy of the MPL was not distributed with this"))


# (licence, text): whole licences, then the one-line notices that name them.
KNOWN_LICENSES = list(dict.fromkeys([
    *((license, f"{title}\n{text}") for license, whole, titles in _SHORT for title in titles
      for text in (whole, re.sub(r"(?m)^\d\. ", "", whole))),
    *_long_licenses(), *_notices()]))
