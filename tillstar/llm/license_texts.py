"""Templates for common public licenses and notices, as (label, markup) pairs."""


def _optional(markup: str) -> str:
    return f"<<beginOptional>>{markup}<<endOptional>>"


def _variable(name: str, min_words: int, max_words: int) -> str:
    return f'<<var;name="{name}";words="{min_words},{max_words}">>'


# License family names without a version.
FAMILY_NAMES = [
    ("gpl", "GNU General Public License"),
    ("apache", "Apache License"),
    ("cc-by", "CC BY"),
    ("mit", "MIT License"),
]

_COPYRIGHT = _optional(f"Copyright {_variable('holder', 1, 20)}")
_LICENSED_UNDER = _optional(
    f"{_optional('This work is')} licensed under {_optional('the')}"
)

_GNU_NAMES = {
    "gpl": "GNU General Public License",
    "lgpl": "GNU Lesser General Public License",
    "agpl": "GNU Affero General Public License",
}
_GNU_VERSIONS = [
    ("gpl", "2.0"),
    ("gpl", "3.0"),
    ("lgpl", "2.1"),
    ("lgpl", "3.0"),
    ("agpl", "3.0"),
]

_CREATIVE_COMMONS_NAMES = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# Notices that name a specific license version or reserve all rights.
NOTICES = [
    ("all-rights-reserved", f"{_COPYRIGHT} All rights reserved."),
    ("apache-2.0", f"{_LICENSED_UNDER} Apache License, {_optional('Version')} 2.0"),
    (
        "mpl-2.0",
        f"{_LICENSED_UNDER} Mozilla Public License, {_optional('Version')} {_optional('v.')} 2.0",
    ),
    ("cc0-1.0", f"{_LICENSED_UNDER} CC0 1.0 {_optional('Universal')}"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    *(
        (
            f"{family}-{version}",
            f"{_LICENSED_UNDER} {_GNU_NAMES[family]}"
            f" {_optional('as published by the Free Software Foundation')} {_optional('either')}"
            f" version {version.removesuffix('.0')} {_optional('of the License')}",
        )
        for family, version in _GNU_VERSIONS
    ),
    *(
        (f"cc-{code}-{version}", f"{_LICENSED_UNDER} {wording} {version}")
        for code, name in _CREATIVE_COMMONS_NAMES.items()
        for wording in (f"CC {code}", f"Creative Commons {name}")
        for version in ("3.0", "4.0")
    ),
]

_MIT = f"""{_optional("MIT License")} {_COPYRIGHT}
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice {_optional("(including the next paragraph)")}
shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL {_variable("liable", 1, 12)} BE LIABLE FOR ANY CLAIM, DAMAGES OR
OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = f"""{_optional("ISC License")} {_COPYRIGHT}
Permission to use, copy, modify, and{_optional("/or")} distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND {_variable("author", 1, 12)} DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
SHALL {_variable("liable", 1, 12)} BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL
DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION
OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

_BULLET = _variable("bullet", 0, 1)

_BSD_CONDITIONS = f"""{_COPYRIGHT}
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
{_BULLET} Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer.
{_BULLET} Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_NO_ENDORSEMENT = f"""
{_BULLET} Neither the name of {_variable("organization", 1, 12)} nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_BSD_DISCLAIMER = f"""
THIS SOFTWARE IS PROVIDED BY {_variable("provider", 1, 12)} "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR
A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL {_variable("liable", 1, 12)} BE LIABLE FOR
ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT
LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN
IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

# Full texts of short licenses.
FULL_TEXTS = [
    ("mit-text", _MIT),
    ("isc-text", _ISC),
    ("bsd-2-clause-text", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    ("bsd-3-clause-text", _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER),
]

KNOWN_LICENSES = FAMILY_NAMES + NOTICES + FULL_TEXTS
