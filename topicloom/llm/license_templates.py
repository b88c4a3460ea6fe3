"""Templates for matching the names and standard notices of common licenses."""

from __future__ import annotations

import math
import re
from itertools import pairwise
from typing import Any, NamedTuple

# Matches runs of digits, lowercase letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Maximum number of words per template when a notice is split.
MAX_WORDS_PER_PART = 32
# Stricter threshold, since disclaimers of different licenses share up to about 90% of their words.
DISCLAIMER_CONTAINMENT = 0.95


class Template(NamedTuple):
    """A reference text and the license label assigned when it matches.

    A block matches if it contains at least the ``containment`` fraction of the template's distinct
    words. If ``phrase`` is set, all of the words must appear consecutively.

    For wording shared with another license, ``yields_to`` names the label that takes precedence:
    the template is ignored in documents that match that label.
    """

    label: str
    text: str
    phrase: bool = False
    containment: float = 0.85
    yields_to: str | None = None


def tokenize(text: str) -> list[str]:
    """Split text into words the same way the license scan does."""
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def split_into_templates(label: str, text: str, **options: Any) -> list[Template]:
    """Split a text of any length into templates of near-equal size.

    Splitting evenly avoids a short, generic remainder that would match unrelated text.
    """
    words = tokenize(text)
    n_parts = math.ceil(len(words) / MAX_WORDS_PER_PART) or 1
    bounds = pairwise(len(words) * part // n_parts for part in range(n_parts + 1))
    return [
        Template(label, " ".join(words[start:end]), **options) for start, end in bounds
    ]


# Names of the four most common licenses.
BASE_PHRASES = (
    Template("gpl", "GNU General Public License", phrase=True),
    Template("apache", "Apache License", phrase=True),
    Template("cc-by", "CC BY", phrase=True),
    Template("mit", "MIT License", phrase=True),
)

# Names of other licenses and terms.
OTHER_PHRASES = (
    Template("agpl", "GNU Affero General Public License", phrase=True),
    Template("all-rights-reserved", "All rights reserved", phrase=True),
    Template("bsd", "BSD License", phrase=True),
    Template("cc-by-nc", "CC BY-NC", phrase=True),
    Template("cc-by-nd", "CC BY-ND", phrase=True),
    Template("cc-by-sa", "CC BY-SA", phrase=True),
    Template("cc0", "CC0 1.0", phrase=True),
    Template("gfdl", "GNU Free Documentation License", phrase=True),
    Template("lgpl", "GNU Lesser General Public License", phrase=True),
    Template("mpl", "Mozilla Public License", phrase=True),
)

# Opening words of standard notices, which are often reworded or appear without the license name.
NOTICES = (
    Template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License.",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    Template(
        "cc-by",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        containment=1.0,
    ),
)

# Remaining text of each notice above. CC BY has no entry because its notice is a single sentence.
NOTICE_BODIES = (
    *split_into_templates(
        "apache",
        """You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the
        License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
        either express or implied. See the License for the specific language governing permissions
        and limitations under the License.""",
        containment=DISCLAIMER_CONTAINMENT,
    ),
    *split_into_templates(
        "bsd",
        """Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer. Redistributions in binary form must reproduce the
        above copyright notice, this list of conditions and the following disclaimer in the
        documentation and/or other materials provided with the distribution. Neither the name of the
        copyright holder nor the names of its contributors may be used to endorse or promote
        products derived from this software without specific prior written permission.""",
    ),
    *split_into_templates(
        "bsd",
        """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY
        EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
        MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
        COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
        EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
        SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
        HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR
        TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE,
        EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
        containment=DISCLAIMER_CONTAINMENT,
    ),
    Template(
        "isc",
        "provided that the above copyright notice and this permission notice appear in all copies.",
        phrase=True,
    ),
    *split_into_templates(
        "isc",
        """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO
        THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
        SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR
        ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
        CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE
        OR PERFORMANCE OF THIS SOFTWARE.""",
        containment=DISCLAIMER_CONTAINMENT,
    ),
    *split_into_templates(
        "mit",
        """(the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or
        sell copies of the Software, and to permit persons to whom the Software is furnished to do
        so, subject to the following conditions:""",
    ),
    *split_into_templates(
        "mit",
        """The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.""",
    ),
    *split_into_templates(
        "mit",
        """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
        INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
        PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE
        FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
        OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
        DEALINGS IN THE SOFTWARE.""",
        containment=DISCLAIMER_CONTAINMENT,
        yields_to="unlicense",
    ),
    *split_into_templates("mpl", "You can obtain one at https://mozilla.org/MPL/2.0/."),
    *split_into_templates(
        "unlicense",
        """Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software,
        either in source code form or as a compiled binary, for any purpose, commercial or
        non-commercial, and by any means. In jurisdictions that recognize copyright laws, the author
        or authors of this software dedicate any and all copyright interest in the software to the
        public domain. We make this dedication for the benefit of the public at large and to the
        detriment of our heirs and successors. We intend this dedication to be an overt act of
        relinquishment in perpetuity of all present and future rights to this software under
        copyright law.""",
    ),
    Template(
        "unlicense",
        "For more information, please refer to unlicense.org",
        containment=1.0,
    ),
)

TEMPLATES = (*BASE_PHRASES, *OTHER_PHRASES, *NOTICES, *NOTICE_BODIES)
