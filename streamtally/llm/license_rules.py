"""Sentence patterns for well-known license notices, and rules that map them to licenses.

Patterns match normalized sentences: lowercase, American spelling, punctuation collapsed to single
spaces, and no "version" or "v" before a number. Licenses are named by their SPDX identifiers.
"""

from typing import NamedTuple

PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"
RESERVED = "reserved"


class LicenseRule(NamedTuple):
    """A license, its family, and its ordered sentence IDs. A `?` suffix marks an ID as optional."""

    license: str
    family: str
    sentences: str


# Prefilter: only sentences containing one of these keywords are matched. Every pattern below is
# covered by a keyword.
KEYWORDS = (
    "licen",
    "copyright",
    "rights",
    "permission",
    "redistribut",
    "warrant",
    "advertising",
    "domain",
    "commons",
    "cc by",
    "cc-by",
    "cc0",
    "proprietary",
)

_CC_BY_PREFIX = r"(?:cc|creative commons) (?:by|attribution)"
_NON_COMMERCIAL = r"(?:nc|non ?commercial)"
_SHARE_ALIKE = r"(?:sa|share ?alike)"
_NO_DERIVATIVES = r"(?:nd|no ?deriv\w*)"
_UP_TO_NUMBER = r"[^0-9]{0,80}"

# (license, family, pattern) for licenses identifiable from one sentence, most specific first.
_NAMED_LICENSES = (
    ("CC-BY-NC-SA", RESTRICTED, rf"{_CC_BY_PREFIX} {_NON_COMMERCIAL} {_SHARE_ALIKE}"),
    (
        "CC-BY-NC-ND",
        RESTRICTED,
        rf"{_CC_BY_PREFIX} {_NON_COMMERCIAL} {_NO_DERIVATIVES}",
    ),
    ("CC-BY-NC-4.0", RESTRICTED, rf"{_CC_BY_PREFIX} {_NON_COMMERCIAL} 4"),
    ("CC-BY-NC", RESTRICTED, rf"{_CC_BY_PREFIX} {_NON_COMMERCIAL}"),
    ("CC-BY-ND", RESTRICTED, rf"{_CC_BY_PREFIX} {_NO_DERIVATIVES}"),
    ("CC-BY-SA-4.0", COPYLEFT, rf"{_CC_BY_PREFIX} {_SHARE_ALIKE} 4"),
    ("CC-BY-SA", COPYLEFT, rf"{_CC_BY_PREFIX} {_SHARE_ALIKE}"),
    ("CC-BY-4.0", PERMISSIVE, rf"{_CC_BY_PREFIX} 4"),
    ("CC-BY", PERMISSIVE, _CC_BY_PREFIX),
    ("CC0-1.0", PERMISSIVE, r"cc0|creative commons zero"),
    ("AGPL-3.0", COPYLEFT, r"affero general public license|agpl"),
    ("LGPL-3.0", COPYLEFT, rf"(?:lesser general public license|lgpl){_UP_TO_NUMBER} 3"),
    (
        "LGPL-2.1",
        COPYLEFT,
        rf"(?:lesser general public license|lgpl){_UP_TO_NUMBER} 2 1",
    ),
    ("LGPL", COPYLEFT, r"(?:lesser|library) general public license|lgpl"),
    ("GPL-3.0", COPYLEFT, rf"(?:general public license|gpl){_UP_TO_NUMBER} 3"),
    ("GPL-2.0", COPYLEFT, rf"(?:general public license|gpl){_UP_TO_NUMBER} 2"),
    ("GPL", COPYLEFT, r"general public license|gpl"),
    ("GFDL", COPYLEFT, r"free documentation license|gfdl"),
    ("MPL-2.0", COPYLEFT, r"(?:mozilla public license|mpl) 2"),
    ("Apache-2.0", PERMISSIVE, r"apache (?:software )?(?:license )?2"),
    ("BSD-3-Clause", PERMISSIVE, r"bsd 3 clause|3 clause bsd|new bsd"),
    ("BSD-2-Clause", PERMISSIVE, r"bsd 2 clause|2 clause bsd|simplified bsd"),
    ("MIT", PERMISSIVE, r"mit licensed?|(?:under|under the|license|identifier) mit"),
    ("ISC", PERMISSIVE, r"isc licensed?|(?:under|under the|license|identifier) isc"),
    (
        "Unlicense",
        PERMISSIVE,
        r"unlicense|free and unencumbered software released into the public",
    ),
    (
        "public-domain",
        PERMISSIVE,
        r"(?:released|dedicated|placed) \w+ the public domain",
    ),
    (
        "proprietary",
        RESTRICTED,
        r"proprietary and confidential|confidential and proprietary",
    ),
    ("all-rights-reserved", RESERVED, r"all rights reserved"),
)

# (sentence ID, pattern) pairs. Each sentence gets the ID of the first matching pattern.
SENTENCE_PATTERNS = (
    (
        "denial",
        r"(?:not|never|no longer) (?:licensed|released|distributed|available) under",
    ),
    ("pointer", r"(?:see|copy of) the [a-z ]{0,40}(?:license|mpl)(?! \d)"),
    (
        "mit-grant",
        r"permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit-notice",
        r"above copyright notice and this permission notice .{0,40}shall be included",
    ),
    (
        "isc-grant",
        r"permission to use copy modify and (?:or )?distribute this software for any",
    ),
    ("bsd-grant", r"redistribution and use in source and binary forms"),
    ("bsd-source", r"redistributions of source code must retain"),
    ("bsd-binary", r"redistributions in binary form must reproduce"),
    ("bsd-advertising", r"all advertising materials mentioning features"),
    ("bsd-endorsement", r"endorse or promote products .{0,80}prior written permission"),
    ("as-is", r"software is provided .{0,120}as is .{0,80}warrant\w+"),
    *((name, pattern) for name, _, pattern in _NAMED_LICENSES),
)

_BSD_COMMON_CLAUSES = "bsd-grant bsd-source bsd-binary"

# Rules are applied in order and consume the sentences they match, so longer notices come first.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        PERMISSIVE,
        f"{_BSD_COMMON_CLAUSES} bsd-advertising bsd-endorsement? as-is",
    ),
    LicenseRule(
        "BSD-3-Clause", PERMISSIVE, f"{_BSD_COMMON_CLAUSES} bsd-endorsement as-is"
    ),
    LicenseRule("BSD-2-Clause", PERMISSIVE, f"{_BSD_COMMON_CLAUSES} as-is"),
    LicenseRule("MIT", PERMISSIVE, "mit-grant mit-notice as-is"),
    LicenseRule("MIT-0", PERMISSIVE, "mit-grant as-is"),
    LicenseRule("ISC", PERMISSIVE, "isc-grant as-is"),
    *(LicenseRule(name, family, name) for name, family, _ in _NAMED_LICENSES),
)
