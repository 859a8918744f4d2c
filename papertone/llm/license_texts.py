"""Reference texts for common short licenses and standard license notices, keyed by SPDX identifier."""

from collections.abc import Iterator
from itertools import product

# License categories, ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "unclassified",
    "restricted",
    "proprietary",
)

# Maps each license ID to its category and the aliases used in notices.
LICENSES = {
    "0BSD": ("permissive", ["Zero-Clause BSD License", "BSD Zero Clause License"]),
    "AGPL-3.0": (
        "copyleft",
        ["GNU Affero General Public License version 3", "GNU AGPL v3", "AGPL v3"],
    ),
    "Apache-2.0": ("permissive", ["Apache License Version 2.0", "Apache License 2.0"]),
    "BSD-2-Clause": ("permissive", ["2-Clause BSD License", "Simplified BSD License"]),
    "BSD-3-Clause": (
        "permissive",
        ["3-Clause BSD License", "New BSD License", "Modified BSD License"],
    ),
    "BSL-1.0": ("permissive", ["Boost Software License Version 1.0"]),
    "CC0-1.0": ("public_domain", ["CC0", "CC0 1.0 Universal", "Creative Commons Zero"]),
    "EPL-2.0": (
        "weak_copyleft",
        ["Eclipse Public License 2.0", "Eclipse Public License v2.0"],
    ),
    "GFDL-1.3": ("copyleft", ["GNU Free Documentation License version 1.3"]),
    "GPL-2.0": (
        "copyleft",
        ["GNU General Public License version 2", "GNU GPL v2", "GPL v2"],
    ),
    "GPL-3.0": (
        "copyleft",
        ["GNU General Public License version 3", "GNU GPL v3", "GPL v3"],
    ),
    "ISC": ("permissive", []),
    "LGPL-2.1": (
        "weak_copyleft",
        ["GNU Lesser General Public License version 2.1", "LGPL v2.1"],
    ),
    "LGPL-3.0": (
        "weak_copyleft",
        ["GNU Lesser General Public License version 3", "LGPL v3"],
    ),
    "MIT": ("permissive", []),
    "MPL-2.0": (
        "weak_copyleft",
        ["Mozilla Public License Version 2.0", "Mozilla Public License 2.0"],
    ),
    "Unlicense": ("public_domain", []),
    "Zlib": ("permissive", []),
}

# Creative Commons license types (with category and full name) and versions.
CREATIVE_COMMONS_TYPES = {
    "BY": ("permissive", "Attribution"),
    "BY-SA": ("copyleft", "Attribution-ShareAlike"),
    "BY-ND": ("restricted", "Attribution-NoDerivatives"),
    "BY-NC": ("restricted", "Attribution-NonCommercial"),
    "BY-NC-SA": ("restricted", "Attribution-NonCommercial-ShareAlike"),
    "BY-NC-ND": ("restricted", "Attribution-NonCommercial-NoDerivatives"),
}
CREATIVE_COMMONS_VERSIONS = {
    "2.0": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}

LICENSES |= {
    f"CC-{license_type}-{version}": (
        category,
        [f"Creative Commons {name} {version} {scope} License"],
    )
    for (license_type, (category, name)), (version, scope) in product(
        CREATIVE_COMMONS_TYPES.items(), CREATIVE_COMMONS_VERSIONS.items()
    )
}

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Phrases that precede the license name in a one-sentence notice.
NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This project is",
    "This software is",
    "This file is",
    "This article is",
)
NOTICE_VERBS = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
)
NOTICE_ARTICLES = ("", "the", "the terms of the")

MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
"""

BSD_NO_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""

BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted
"""

ISC_CONDITION = "provided that the above copyright notice and this permission notice appear in all copies."

ISC_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.
"""

ZLIB = """
This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
liable for any damages arising from the use of this software.
Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter
it and redistribute it freely, subject to the following restrictions:
1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software.
If you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
software.
3. This notice may not be removed or altered from any source distribution.
"""

APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.
"""

GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published
by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.
You should have received a copy of the {name} along with this program. If not, see <https://www.gnu.org/licenses/>.
"""

MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

FULL_TEXTS = {
    "0BSD": ISC_GRANT + ISC_DISCLAIMER,
    "BSD-2-Clause": BSD_CONDITIONS + BSD_DISCLAIMER,
    "BSD-3-Clause": BSD_CONDITIONS + BSD_NO_ENDORSEMENT + BSD_DISCLAIMER,
    "ISC": ISC_GRANT + ISC_CONDITION + ISC_DISCLAIMER,
    "MIT": MIT,
    "Zlib": ZLIB,
}

HEADERS = {
    "AGPL-3.0": GNU_HEADER.format(name="GNU Affero General Public License", version=3),
    "Apache-2.0": APACHE_HEADER,
    "GPL-2.0": GNU_HEADER.format(name="GNU General Public License", version=2),
    "GPL-3.0": GNU_HEADER.format(name="GNU General Public License", version=3),
    "LGPL-3.0": GNU_HEADER.format(name="GNU Lesser General Public License", version=3),
    "MPL-2.0": MOZILLA_HEADER,
}


def iter_license_aliases() -> Iterator[tuple[str, str, str]]:
    """Yield `(license, category, name)` for every name a notice may use to refer to a license."""
    for license_id, (category, aliases) in LICENSES.items():
        for name in (license_id, f"{license_id} License", *aliases):
            yield license_id, category, name


def build_notice_prefixes() -> list[str]:
    """Return all prefixes that can precede the license name in a one-sentence notice."""
    return [
        " ".join(words)
        for words in product(NOTICE_SUBJECTS, NOTICE_VERBS, NOTICE_ARTICLES)
    ] + ["License:"]


def iter_license_texts() -> Iterator[tuple[str, str, str]]:
    """Yield `(license, category, text)` for full texts (with and without a title), headers and SPDX tags."""
    yield ALL_RIGHTS_RESERVED, "proprietary", "All rights reserved."
    for license_id, (category, _) in LICENSES.items():
        for suffix in ("", "-only", "-or-later") if "GPL" in license_id else ("",):
            yield license_id, category, f"SPDX-License-Identifier: {license_id}{suffix}"
        if license_id in HEADERS:
            yield license_id, category, HEADERS[license_id]
        if license_id in FULL_TEXTS:
            name = f"{license_id} License"
            for title in ("", name, f"The {name}", f"The {name} ({license_id})"):
                yield license_id, category, title + FULL_TEXTS[license_id]
