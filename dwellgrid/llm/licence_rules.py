"""Patterns for known licence sentences, and rules that map sentence sequences to licences.

Patterns match normalised text: lowercase, American spelling, and each run of non-alphanumeric
characters collapsed to one space. They are applied in order, each to the previous one's output.
"""

from typing import NamedTuple

_GRANTED = (
    "(?:licensed|released|distributed|published|provided|available|covered|shared)"
)
_UNDER = f"(?:{_GRANTED} under(?: the terms of)?(?: the| an?)?|spdx license identifier)"
_GNU = f"(?:{_UNDER}|modify it under the terms of the)(?: gnu)?"
_BY_FSF = "(?: as published by the free software foundation)?(?: either)?"
_VERSION = " ?(?:version |v ?)?"
_CC = f"{_UNDER} (?:cc by|creative commons attribution)"
_NC = "(?:nc|non ?commercial)"
_SA = "(?:sa|share ?alike)"
_ND = "(?:nd|no ?deriv(?:ative)?s)"

# Patterns for the full licence texts and their common short notices.
SENTENCE_PATTERNS = {
    "DENIAL": f"(?:not|never|no longer)(?: be| been)? {_GRANTED} under(?: (?!but )[a-z0-9]++)*+",
    "MIT_GRANT": "permission is hereby granted free of charge to any person obtaining a copy",
    "MIT_CONDITION": "copyright notice and this permission notice shall be included in all copies",
    "ISC_GRANT": "permission to use copy modify and(?: or)? distribute this software for any",
    "ISC_CONDITION": "copyright notice and this permission notice appear in all copies",
    "BSD_GRANT": "redistribution and use in source and binary forms with or without modification",
    "BSD_SOURCE": "redistributions of source code must retain the above copyright notice",
    "BSD_BINARY": "redistributions in binary form must reproduce the above copyright notice",
    "BSD_ADVERTISING": "all advertising materials mentioning features or use of this software",
    "BSD_ENDORSEMENT": "be used to endorse or promote products derived from this software",
    "ZLIB_GRANT": "permission is granted to anyone to use this software for any purpose",
    "ZLIB_ORIGIN": "the origin of this software must not be misrepresented",
    "UNLICENSE_GRANT": "free and unencumbered software released into the public domain",
    "MIT_NOTICE": f"{_UNDER} mit",
    "ISC_NOTICE": f"{_UNDER} isc",
    "BSD_2_NOTICE": f"{_UNDER} (?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "BSD_3_NOTICE": f"{_UNDER} (?:bsd 3 clause|3 clause bsd|new bsd)",
    "APACHE_2_NOTICE": f"{_UNDER} apache(?: software)?(?: license)?{_VERSION}2",
    "APACHE_COPY": "you may obtain a copy of the license at",
    "APACHE_TERMS": "see the license for the specific language governing permissions",
    "MPL_2_NOTICE": f"(?:{_UNDER}|to the terms of the) (?:mozilla public license|mpl){_VERSION}2",
    "AGPL_3_NOTICE": f"{_GNU} (?:affero general public license|agpl){_BY_FSF}{_VERSION}3",
    "LGPL_2_NOTICE": f"{_GNU} (?:lesser general public license|lgpl){_BY_FSF}{_VERSION}2 1",
    "LGPL_3_NOTICE": f"{_GNU} (?:lesser general public license|lgpl){_BY_FSF}{_VERSION}3",
    "GPL_2_NOTICE": f"{_GNU} (?:general public license|gpl){_BY_FSF}{_VERSION}2",
    "GPL_3_NOTICE": f"{_GNU} (?:general public license|gpl){_BY_FSF}{_VERSION}3",
    "GPL_NOTICE": f"{_GNU} (?:general public license|gpl)",
    "OR_LATER": "or (?:at your option )?(?:any later version|later)",
    "GNU_DETAILS": "general public license for more details",
    "GNU_COPY": "you should have received a copy of the gnu",
    "CC_BY_NC_SA_NOTICE": f"{_CC} {_NC} {_SA}",
    "CC_BY_NC_ND_NOTICE": f"{_CC} {_NC} {_ND}",
    "CC_BY_NC_NOTICE": f"{_CC} {_NC}",
    "CC_BY_SA_NOTICE": f"{_CC} {_SA}",
    "CC_BY_ND_NOTICE": f"{_CC} {_ND}",
    "CC_BY_NOTICE": _CC,
    "CC_VERSION_3": "(?<=_NOTICE )(?:license )?(?:version )?3 0",
    "CC_VERSION_4": "(?<=_NOTICE )(?:license )?(?:version )?4 0",
    "CC0_NOTICE": f"{_UNDER} (?:cc0|creative commons zero)",
    "NO_WARRANTY": "as is(?: basis)? (?:without|and any|and the author)|without any warranty",
    "NO_LIABILITY": "in no event (?:shall|will) the",
    "COPYRIGHT": "copyright(?: c)? [0-9]{4}",
    "ALL_RIGHTS_RESERVED": "all rights reserved",
}

# Prefilter: only sentences containing one of these keywords or stems are matched.
LEGAL_WORDS = (
    "advertising|copyright|licen[cs]e|liable|misrepresented|permission|redistribut|reserved"
    r"|under\b|unencumbered|warrant"
)
# An unrecognised sentence containing one of these may alter the terms, so it breaks a rule match.
BINDING_WORDS = "licens|permission|redistribut"

# Ordered from least to most restrictive.
FAMILIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)


class Rule(NamedTuple):
    """A licence and the sentence id sequence that identifies it. Ids ending in ``?`` are optional."""

    licence: str
    family: str
    sentences: str


def _gnu_rules(name: str, notice: str) -> list[Rule]:
    return [
        Rule(f"{name}-or-later", "copyleft", f"{notice} OR_LATER"),
        Rule(f"{name}-only", "copyleft", notice),
    ]


def _creative_commons_rules(name: str, family: str) -> list[Rule]:
    notice = f"{name.replace('-', '_')}_NOTICE"
    versioned_rules = [
        Rule(f"{name}-{n}.0", family, f"{notice} CC_VERSION_{n}") for n in (3, 4)
    ]
    return [*versioned_rules, Rule(name, family, notice)]


_BSD = "BSD_GRANT BSD_SOURCE BSD_BINARY"

# A match consumes its sentences, so when two rules share a prefix the longer one must come first.
RULES = (
    Rule(
        "BSD-4-Clause",
        "permissive",
        f"{_BSD} BSD_ADVERTISING BSD_ENDORSEMENT NO_WARRANTY",
    ),
    Rule("BSD-3-Clause", "permissive", f"{_BSD} BSD_ENDORSEMENT NO_WARRANTY"),
    Rule("BSD-2-Clause", "permissive", f"{_BSD} NO_WARRANTY"),
    Rule("MIT", "permissive", "MIT_GRANT MIT_CONDITION NO_WARRANTY? NO_LIABILITY?"),
    Rule("MIT-0", "permissive", "MIT_GRANT NO_WARRANTY NO_LIABILITY?"),
    Rule("ISC", "permissive", "ISC_GRANT ISC_CONDITION NO_WARRANTY? NO_LIABILITY?"),
    Rule("0BSD", "permissive", "ISC_GRANT NO_WARRANTY NO_LIABILITY?"),
    Rule("Zlib", "permissive", "ZLIB_GRANT ZLIB_ORIGIN"),
    Rule("Unlicense", "public_domain", "UNLICENSE_GRANT"),
    Rule("CC0-1.0", "public_domain", "CC0_NOTICE"),
    Rule("MIT", "permissive", "MIT_NOTICE"),
    Rule("ISC", "permissive", "ISC_NOTICE"),
    Rule("BSD-2-Clause", "permissive", "BSD_2_NOTICE"),
    Rule("BSD-3-Clause", "permissive", "BSD_3_NOTICE"),
    Rule(
        "Apache-2.0",
        "permissive",
        "APACHE_2_NOTICE APACHE_COPY? NO_WARRANTY? APACHE_TERMS?",
    ),
    Rule("MPL-2.0", "copyleft", "MPL_2_NOTICE"),
    *_gnu_rules("AGPL-3.0", "AGPL_3_NOTICE"),
    *_gnu_rules("LGPL-2.1", "LGPL_2_NOTICE"),
    *_gnu_rules("LGPL-3.0", "LGPL_3_NOTICE"),
    *_gnu_rules("GPL-2.0", "GPL_2_NOTICE"),
    *_gnu_rules("GPL-3.0", "GPL_3_NOTICE"),
    Rule("GPL-1.0-or-later", "copyleft", "GPL_NOTICE"),
    *_creative_commons_rules("CC-BY-NC-SA", "non_commercial"),
    *_creative_commons_rules("CC-BY-NC-ND", "non_commercial"),
    *_creative_commons_rules("CC-BY-NC", "non_commercial"),
    *_creative_commons_rules("CC-BY-SA", "copyleft"),
    *_creative_commons_rules("CC-BY-ND", "no_derivatives"),
    *_creative_commons_rules("CC-BY", "permissive"),
    Rule("All-Rights-Reserved", "proprietary", "ALL_RIGHTS_RESERVED"),
)
# "All rights reserved" directly before a grant is just part of the copyright line.
PREAMBLE = "ALL_RIGHTS_RESERVED?"
