"""Licence notices, headers and short licence texts, by SPDX identifier."""

from __future__ import annotations

#: Licences and the names by which short notices call them.
NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, Version 2.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v. 2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "CC0-1.0": ["CC0 1.0 Universal", "Creative Commons CC0 1.0 Universal Public Domain Dedication"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
}
#: The GNU licences: name, short name and versions.
GNU = {
    "GPL": ("GNU General Public License", "GNU GPL", ["2", "3"]),
    "LGPL": ("GNU Lesser General Public License", "GNU LGPL", ["2.1", "3"]),
    "AGPL": ("GNU Affero General Public License", "GNU AGPL", ["3"]),
}
NOTICES = ["Released under the {}.", "Licensed under the {}.", "Distributed under the {}.", "This work is licensed under a {}."]

_GNU_TERMS = (
    "This {thing} is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the Free "
    "Software Foundation, either version {version} of the License, or (at your option) any later version."
)
_GNU_WARRANTY = (
    " This {thing} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."
)
_GNU_COPY = " You should have received a copy of the {name} along with this {thing}. If not, see <https://www.gnu.org/licenses/>."

_AS_IS = (
    ' THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF '
    "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR "
    "ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH "
    "THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
    '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
    "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
    "subject to the following conditions:"
)
_MIT_CONDITION = " The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."
_APACHE = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
    "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
)
_APACHE_REST = (
    " Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
    '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language '
    "governing permissions and limitations under the License."
)
_ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
    "the above copyright notice and this permission notice appear in all copies."
)
_ISC_WARRANTY = (
    ' THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES '
    "OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY "
    "DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, "
    "ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
)
_BSD_2 = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions "
    "are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution."
)
_BSD_3 = (
    " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from "
    "this software without specific prior written permission."
)
_BSD_WARRANTY = (
    ' THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT '
    "LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT "
    "HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT "
    "LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY "
    "THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF "
    "THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_MPL = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
_MPL_REST = " If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
_UNLICENSE = "This is free and unencumbered software released into the public domain."
_UNLICENSE_REST = (
    " Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled "
    "binary, for any purpose, commercial or non-commercial, and by any means."
)


def _gnu_templates() -> list[tuple[str, str]]:
    found = []
    for short, (name, called, versions) in GNU.items():
        for version in versions:
            license = f"{short}-{version if '.' in version else version + '.0'}"
            found += [
                (license, f"This work is licensed under the {name}, version {version}."),
                *((license, notice.format(f"{title} {v}")) for notice in NOTICES[:3] for title in (name, called) for v in (f"v{version}", f"version {version}")),
            ]
            for thing in ("program", "library"):
                terms = _GNU_TERMS.format(thing=thing, name=name, version=version)
                warranty, copy = _GNU_WARRANTY.format(thing=thing, name=name), _GNU_COPY.format(thing=thing, name=name)
                found += [(license, terms), (license, terms + warranty), (license, terms + warranty + copy)]
    return found


def _spdx_tags() -> list[tuple[str, str]]:
    gnu = [f"{short}-{v if '.' in v else v + '.0'}" for short, (_, _, versions) in GNU.items() for v in versions]
    tags = [(name, name) for name in [*NAMES, *gnu, "Unlicense", "Zlib", "0BSD"]] + [(name, f"{name}-{end}") for name in gnu for end in ("only", "or-later")]
    return [(name, f"SPDX-License-Identifier: {tag}") for name, tag in tags]


TEMPLATES = [
    *((license, notice.format(name)) for license, names in NAMES.items() for name in names for notice in NOTICES),
    *((license, f"Licensed under {name}.") for license, names in NAMES.items() for name in names[:1] if license.startswith("CC-")),
    *_gnu_templates(),
    *_spdx_tags(),
    ("Apache-2.0", _APACHE), ("Apache-2.0", _APACHE + _APACHE_REST),
    ("MIT", _MIT), ("MIT", _MIT + _MIT_CONDITION), ("MIT", _MIT + _MIT_CONDITION + _AS_IS),
    ("ISC", _ISC), ("ISC", _ISC + _ISC_WARRANTY),
    ("BSD-2-Clause", _BSD_2), ("BSD-2-Clause", _BSD_2 + _BSD_WARRANTY),
    ("BSD-3-Clause", _BSD_2 + _BSD_3), ("BSD-3-Clause", _BSD_2 + _BSD_3 + _BSD_WARRANTY),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("MPL-2.0", _MPL), ("MPL-2.0", _MPL + _MPL_REST),
    ("Unlicense", _UNLICENSE), ("Unlicense", _UNLICENSE + _UNLICENSE_REST),
]
