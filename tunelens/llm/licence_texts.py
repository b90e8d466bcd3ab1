"""Public licence texts and one-line notices, by SPDX identifier.

Copyright lines are left out, as the comparison ignores them.  The long
licences lie as one file each in ``licence_files``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_NO_WARRANTY = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_WARRANTY = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_WARRANTY = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE
USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_MIT_GRANT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software."""

_BSD_3 = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

#: Who provides the software and who is not liable, as BSD licences put it.
_BSD_PARTIES = [
    ("COPYRIGHT HOLDERS AND", "COPYRIGHT HOLDER OR"), ("COPYRIGHT HOLDERS AND", "COPYRIGHT HOLDERS OR"),
    ("REGENTS AND", "REGENTS OR"), ("AUTHOR AND", "AUTHOR OR"), ("AUTHORS AND", "AUTHORS OR"),
]


def _bsd(conditions: str) -> list[str]:
    """A BSD licence for each usual wording, with numbered and with other list marks."""
    return [
        terms + _BSD_WARRANTY.replace(_BSD_PARTIES[0][0], provider).replace(_BSD_PARTIES[0][1], liable)
        for terms in (conditions, re.sub(r"(?m)^\d\. ", "", conditions))
        for provider, liable in _BSD_PARTIES]


LICENCES = [
    ("MIT", _MIT_GRANT + _NO_WARRANTY),
    *[("BSD-2-Clause", text) for text in _bsd(_BSD_CONDITIONS)],
    *[("BSD-3-Clause", text) for text in _bsd(_BSD_CONDITIONS + _BSD_3)],
    *[("ISC", f"""Permission to use, copy, modify, {also} distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies.""" + _ISC_WARRANTY) for also in ("and/or", "and")],
    ("0BSD", """Permission to use, copy, modify, and/or distribute this software for any purpose with
or without fee is hereby granted.""" + _ISC_WARRANTY),
    ("Zlib", """This software is provided 'as-is', without any express or implied warranty. In no event
will the authors be held liable for any damages arising from the use of this software.
Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:
1. The origin of this software must not be misrepresented; you must not claim that you wrote the
original software. If you use this software in a product, an acknowledgment in the product
documentation would be appreciated but is not required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the
original software.
3. This notice may not be removed or altered from any source distribution."""),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""),
]

#: Names by which one-line notices call a licence.
LICENCE_NAMES = [
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("Apache-2.0", "the Apache License 2.0"),
    ("MIT", "the MIT License"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("GPL-2.0", "the GNU General Public License, version 2"),
    ("GPL-3.0", "the GNU General Public License, version 3"),
    ("LGPL-3.0", "the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "the Mozilla Public License, version 2.0"),
    ("CC0-1.0", "CC0 1.0"),
    ("CC-BY-4.0", "CC BY 4.0"),
    ("CC-BY-SA-4.0", "CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "CC BY-NC 4.0"),
    ("CC-BY-ND-4.0", "CC BY-ND 4.0"),
    ("CC-BY-NC-SA-4.0", "CC BY-NC-SA 4.0"),
]

#: What stands before the name in a notice.
NOTICE_OPENINGS = [
    "Licensed under", "Released under", "Distributed under", "This work is licensed under",
    "This file is licensed under", "This software is released under",
]

NOTICES = [
    *[(spdx, f"{opening} {name}") for spdx, name in LICENCE_NAMES for opening in NOTICE_OPENINGS],
    *[(spdx, f"SPDX-License-Identifier: {spdx}") for spdx in dict(LICENCE_NAMES)],
    ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
]

#: The foundation's address in GNU licences, and the one that earlier copies give.
_ADDRESS = r"51 Franklin St(reet)?, Fifth Floor, Boston,? MA\s+02110-1301,?\s+USA"
_EARLIER_ADDRESS = "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA"
#: Behind this line comes advice on using the licence, which many copies leave out.
_END = "END OF TERMS AND CONDITIONS"


def long_licences() -> list[tuple[str, str]]:
    """The licences in ``licence_files``, each in the forms in which it is copied."""
    found = []
    for file in sorted(files(__package__).joinpath("licence_files").iterdir(), key=lambda f: f.name):
        text = file.read_text(encoding="utf-8")
        terms, end, _ = text.partition(_END)
        forms = {text, terms, terms + end}
        forms |= {re.sub(_ADDRESS, _EARLIER_ADDRESS, form) for form in forms}
        found += [(file.name.removesuffix(".txt"), form) for form in sorted(forms)]
    return found
