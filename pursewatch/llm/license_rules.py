"""Sentence patterns found in license notices, and rules that map sentence sequences to licenses.

Patterns are Java regular expressions matched against a normalized sentence: lowercased, with
American spelling, padded with a space at each end, and with all punctuation except the dot in a
version number replaced by single spaces.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple


class Rule(NamedTuple):
    """A license and the ordered, space-separated sentence IDs that identify it.

    An ID ending in ``?`` is optional.
    """

    license: str
    terms: str
    sequence: str


@dataclass(frozen=True)
class LicenseRuleSet:
    """License detection rules. ``cue`` prefilters raw sentences; ``rules`` apply in order."""

    cue: str
    sentences: Mapping[str, str]
    rules: Sequence[Rule]


# Ordered from most to least restrictive.
TERMS = (
    "proprietary",
    "non-commercial",
    "no-derivatives",
    "copyleft",
    "permissive",
    "public",
)

# The lookahead avoids trying every alternative at most positions.
_CUE_PATTERN = (
    r"(?i)(?=[lcpruwe])(?:licen[sc]|rights\W+reserved|public\W+domain|permission|redistribut"
    r"|warrant|endorse|creative\W+commons|cc(?:0|\W?by\b)"
    r"|under\W+(?:the\W+)?(?:gnu|[al]?gpl|mit|bsd|isc|mpl|epl|apache))"
)

# Lookbehind is slow, so patterns only evaluate it after a lookahead has matched the verb.
_NOT_NEGATED = r"(?<! not | never | no longer | not be )"
_GRANT = (
    r"(?: (?=(?:licensed|licenses|released|distributed|published|provided|available|governed"
    rf"|covered|subject|modify it) ){_NOT_NEGATED}(?:modify )?+\S++(?: \S++){{0,5}}? (?:under|by|to)"
    r"|^ license| identifier)(?: \S++){0,12}? "
)
_DEDICATED = rf" (?=(?:released|dedicated|is) ){_NOT_NEGATED}\S++"
_VERSION = (
    r" ?(?:license )?(?:as published by the free software foundation )?"
    r"(?:either )?(?:version |v ?)?"
)
_GPL = r"(?:(?<!lesser |library |affero )general public license|gpl)"
_LGPL = r"(?:(?:lesser|library) general public license|lgpl)"
_CC = r"(?:cc ?by|creative commons attribution)"
_NC = r" (?:nc|non ?commercial)"
_SA = r" (?:sa|share ?alike)"
_ND = r" (?:nd|no ?deriv[a-z]*)"

_SENTENCE_PATTERNS = {
    "all_rights_reserved": r" all rights reserved ",
    "public_domain": rf"{_DEDICATED} (?:in|into|to) the public domain ",
    "unlicense": r" free and unencumbered software ",
    "as_is": r" provided (?:\S+ ){0,12}?as is ",
    "mit_grant": r" permission is hereby granted free of charge to any person obtaining a copy ",
    "mit_notice": r" this permission notice shall be included in all copies ",
    "isc_grant": r" permission to use copy modify and (?:or )?distribute this software for any ",
    "bsd_grant": r" redistribution and use in source and binary forms ",
    "bsd_source": r" redistributions of source code must retain ",
    "bsd_binary": r" redistributions in binary form must reproduce ",
    "bsd_endorse": r" be used to endorse or promote products ",
    "names_mit": rf"{_GRANT}mit ",
    "names_isc": rf"{_GRANT}isc ",
    "names_bsd2": rf"{_GRANT}(?:bsd 2 clause|2 clause bsd|simplified bsd) ",
    "names_bsd3": rf"{_GRANT}(?:bsd 3 clause|3 clause bsd|new bsd) ",
    "names_apache2": rf"{_GRANT}apache{_VERSION}2(?:\.0)? ",
    "names_mpl2": rf"{_GRANT}(?:mozilla public|mpl){_VERSION}2(?:\.0)? ",
    "names_epl2": rf"{_GRANT}(?:eclipse public|epl){_VERSION}2(?:\.0)? ",
    "names_agpl": rf"{_GRANT}(?:affero general public license|agpl)",
    "names_lgpl": rf"{_GRANT}{_LGPL}",
    "names_gpl": rf"{_GRANT}{_GPL}",
    "gnu_version2": rf"(?:general public license|gpl|^ either){_VERSION}2(?:\.[01])? ",
    "gnu_version3": rf"(?:general public license|gpl|^ either){_VERSION}3(?:\.0)? ",
    "or_later": r" any later version |\d or later ",
    "cc_zero": r" (?:cc0|creative commons zero) ",
    "cc_attribution": rf"(?:{_GRANT}{_CC} |^ {_CC} |(?<!under) {_CC} (?:\S+ ){{0,4}}\d\.\d )",
    "cc_noncommercial": rf" {_CC}{_NC} ",
    "cc_sharealike": rf" {_CC}(?:{_NC})?{_SA} ",
    "cc_noderivatives": rf" {_CC}(?:{_NC})?{_ND} ",
}

_RULES = (
    Rule(
        "BSD-3-Clause",
        "permissive",
        "bsd_grant bsd_source bsd_binary bsd_endorse as_is?",
    ),
    Rule("BSD-2-Clause", "permissive", "bsd_grant bsd_source bsd_binary as_is?"),
    Rule("MIT", "permissive", "mit_grant mit_notice as_is?"),
    Rule("MIT-0", "permissive", "mit_grant as_is"),
    Rule("ISC", "permissive", "isc_grant as_is?"),
    Rule("AGPL-3.0-or-later", "copyleft", "names_agpl gnu_version3 or_later"),
    Rule("AGPL-3.0", "copyleft", "names_agpl gnu_version3?"),
    Rule("LGPL-3.0-or-later", "copyleft", "names_lgpl gnu_version3 or_later"),
    Rule("LGPL-3.0", "copyleft", "names_lgpl gnu_version3"),
    Rule("LGPL-2.1-or-later", "copyleft", "names_lgpl gnu_version2 or_later"),
    Rule("LGPL-2.1", "copyleft", "names_lgpl gnu_version2"),
    Rule("LGPL", "copyleft", "names_lgpl"),
    Rule("GPL-3.0-or-later", "copyleft", "names_gpl gnu_version3 or_later"),
    Rule("GPL-3.0", "copyleft", "names_gpl gnu_version3"),
    Rule("GPL-2.0-or-later", "copyleft", "names_gpl gnu_version2 or_later"),
    Rule("GPL-2.0", "copyleft", "names_gpl gnu_version2"),
    Rule("GPL", "copyleft", "names_gpl"),
    Rule(
        "CC-BY-NC-SA", "non-commercial", "cc_attribution cc_noncommercial cc_sharealike"
    ),
    Rule(
        "CC-BY-NC-ND",
        "non-commercial",
        "cc_attribution cc_noncommercial cc_noderivatives",
    ),
    Rule("CC-BY-NC", "non-commercial", "cc_attribution cc_noncommercial"),
    Rule("CC-BY-SA", "copyleft", "cc_attribution cc_sharealike"),
    Rule("CC-BY-ND", "no-derivatives", "cc_attribution cc_noderivatives"),
    Rule("CC-BY", "permissive", "cc_attribution"),
    Rule("CC0-1.0", "public", "public_domain? cc_zero"),
    Rule("Unlicense", "public", "public_domain unlicense"),
    Rule("Public-Domain", "public", "public_domain"),
    Rule("Apache-2.0", "permissive", "names_apache2"),
    Rule("MPL-2.0", "copyleft", "names_mpl2"),
    Rule("EPL-2.0", "copyleft", "names_epl2"),
    Rule("MIT", "permissive", "names_mit"),
    Rule("ISC", "permissive", "names_isc"),
    Rule("BSD-3-Clause", "permissive", "names_bsd3"),
    Rule("BSD-2-Clause", "permissive", "names_bsd2"),
)

# Notices often put "all rights reserved" just before a grant, so every rule allows it as a prefix.
COMMON_LICENSES = LicenseRuleSet(
    _CUE_PATTERN,
    _SENTENCE_PATTERNS,
    (
        *(
            rule._replace(sequence=f"all_rights_reserved? {rule.sequence}")
            for rule in _RULES
        ),
        Rule("All-Rights-Reserved", "proprietary", "all_rights_reserved"),
    ),
)
