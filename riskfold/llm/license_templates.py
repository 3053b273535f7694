"""Text templates for common licenses, named by SPDX identifier where one exists."""

from __future__ import annotations

from importlib.resources import files
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license text and the minimum fraction of its words a document must contain in order.

    If ``opening`` is set, matching that fraction of the opening is enough to identify the license.
    Coverage is still reported against the full text.
    """

    license: str
    text: str
    min_coverage: float = 0.7
    opening: str = ""


# One-line notices contain only a name and version. A single word can distinguish two licenses, so
# they require a full match. Version formats are normalized before matching.
_NOTICES = {
    "All-Rights-Reserved": ["All rights reserved"],
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD"],
    "Apache-2.0": [
        "Apache License 2.0",
        "Apache Software License 2.0",
        "Apache 2.0 License",
    ],
    "MPL-2.0": ["Mozilla Public License 2.0", "MPL 2.0"],
    "GPL-2.0": ["GNU General Public License 2.0", "GPL 2.0"],
    "GPL-3.0": ["GNU General Public License 3.0", "GPL 3.0"],
    "LGPL-2.1": ["Lesser General Public License 2.1", "Lesser GPL 2.1", "LGPL 2.1"],
    "LGPL-3.0": ["Lesser General Public License 3.0", "Lesser GPL 3.0", "LGPL 3.0"],
    "AGPL-3.0": ["Affero General Public License 3.0", "Affero GPL 3.0", "AGPL 3.0"],
    "CC0-1.0": ["CC0 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"],
    "CC-BY-NC-SA-4.0": [
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
    ],
    "CC-BY-NC-ND-4.0": [
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0",
    ],
}

MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies."""

BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

BSD_THIRD_CLAUSE = """ 3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the
GNU {} Public License as published by the Free Software Foundation, either version {} of the
License, or (at your option) any later version."""

UNLICENSE_GRANT = """This is free and unencumbered software released into the public domain. Anyone
is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""

MIT_TEXT = f"""{MIT_GRANT}
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC_TEXT = f"""{ISC_GRANT}
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""

BSD_DISCLAIMER = """ THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

UNLICENSE_TEXT = f"""{UNLICENSE_GRANT}
In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any
and all copyright interest in the software to the public domain. We make this dedication for the
benefit of the public at large and to the detriment of our heirs and successors. We intend this
dedication to be an overt act of relinquishment in perpetuity of all present and future rights to
this software under copyright law.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
For more information, please refer to https://unlicense.org/"""

_BSD_GRANTS = {"BSD-2-Clause": BSD_GRANT, "BSD-3-Clause": BSD_GRANT + BSD_THIRD_CLAUSE}
_LONG_LICENSES = (
    "Apache-2.0",
    "MPL-2.0",
    "GPL-2.0",
    "GPL-3.0",
    "LGPL-2.1",
    "LGPL-3.0",
    "CC0-1.0",
)


def _load_license_text(name: str) -> str:
    """Load a bundled license text, stripping surrounding whitespace and punctuation."""
    return (
        (files(__package__) / "license_texts" / f"{name}.txt")
        .read_text("utf-8")
        .strip(" \n.>!")
    )


TEMPLATES = (
    LicenseTemplate("MIT", MIT_TEXT, opening=MIT_GRANT),
    LicenseTemplate("ISC", ISC_TEXT, opening=ISC_GRANT),
    *(
        LicenseTemplate(name, grant + BSD_DISCLAIMER, opening=grant)
        for name, grant in _BSD_GRANTS.items()
    ),
    *(LicenseTemplate(name, _load_license_text(name)) for name in _LONG_LICENSES),
    LicenseTemplate("Apache-2.0", APACHE_HEADER),
    LicenseTemplate("MPL-2.0", MOZILLA_HEADER),
    LicenseTemplate("GPL-2.0", GNU_HEADER.format("General", "2")),
    LicenseTemplate("GPL-3.0", GNU_HEADER.format("General", "3")),
    LicenseTemplate("LGPL-2.1", GNU_HEADER.format("Lesser General", "2.1")),
    LicenseTemplate("LGPL-3.0", GNU_HEADER.format("Lesser General", "3")),
    LicenseTemplate("AGPL-3.0", GNU_HEADER.format("Affero General", "3")),
    LicenseTemplate("Unlicense", UNLICENSE_TEXT, opening=UNLICENSE_GRANT),
    *(
        LicenseTemplate(name, notice, 1.0)
        for name, notices in _NOTICES.items()
        for notice in notices
    ),
    *(
        LicenseTemplate(name, f"SPDX-License-Identifier: {name}", 1.0)
        for name in _NOTICES
    ),
)
