"""Signature rules that recognise licence statements in text reduced to small-letter words with single spaces.

``LICENSES`` has a line for each licence: label, keyword that has to occur before the pattern is tried, and pattern of
its name. Each gives three rules: the name alone, the name within a grant, and its machine-readable tag. ``PHRASES``
adds statements without a name. A higher priority wins where one finding lies within another.
"""

from __future__ import annotations

from typing import NamedTuple

LICENSES = r"""
apache-1.1      | apache          | apache (?:software )?licen[sc]e (?:version |v )?1 1
apache-2.0      | apache          | apache (?:software )?licen[sc]e (?:version |v )?2(?: 0)?
apache          | apache          | apache (?:software )?licen[sc]e
mit             | mit licen       | mit licen[sc]e
mit-0           | mit no attr     | mit no attribution
x11             | x11 licen       | x11 licen[sc]e
isc             | isc licen       | isc licen[sc]e
bsd-0-clause    | zero clause bsd | zero clause bsd(?: licen[sc]e)?
bsd-2-clause    | bsd             | (?:bsd 2 clause|2 clause bsd|simplified bsd) licen[sc]e
bsd-2-clause    | freebsd         | freebsd licen[sc]e
bsd-3-clause    | bsd             | (?:bsd 3 clause|3 clause bsd|new bsd|revised bsd|modified bsd) licen[sc]e
bsd-4-clause    | bsd             | (?:bsd 4 clause|4 clause bsd|original bsd|old bsd) licen[sc]e
bsd             | bsd licen       | bsd licen[sc]e
gpl-1.0         | public licen    | gnu general public licen[sc]e (?:version |v )?1(?: 0)?
gpl-2.0         | public licen    | gnu general public licen[sc]e (?:version |v )?2(?: 0)?
gpl-3.0         | public licen    | gnu general public licen[sc]e (?:version |v )?3(?: 0)?
gpl-2.0         | gpl             | (?:gnu )?gpl ?(?:version |v )?2(?: 0)?
gpl-3.0         | gpl             | (?:gnu )?gpl ?(?:version |v )?3(?: 0)?
gpl             | gnu gpl         | gnu gpl
lgpl-2.0        | public licen    | (?:gnu )?library general public licen[sc]e(?: (?:version |v )?2(?: 0)?)?
lgpl-2.1        | public licen    | (?:gnu )?lesser general public licen[sc]e (?:version |v )?2 1
lgpl-3.0        | public licen    | (?:gnu )?lesser general public licen[sc]e (?:version |v )?3(?: 0)?
lgpl            | public licen    | (?:gnu )?lesser general public licen[sc]e
lgpl            | lgpl            | (?:gnu )?lgpl ?(?:v ?\d(?: \d)?)?
agpl-3.0        | affero          | (?:gnu )?affero general public licen[sc]e(?: (?:version |v )?3(?: 0)?)?
agpl-3.0        | agpl            | (?:gnu )?agpl ?(?:v ?3(?: 0)?)?
gfdl-1.2        | documentation l | gnu free documentation licen[sc]e (?:version |v )?1 2
gfdl-1.3        | documentation l | gnu free documentation licen[sc]e (?:version |v )?1 3
gfdl            | documentation l | (?:gnu )?free documentation licen[sc]e
mpl-1.1         | mozilla public  | mozilla public licen[sc]e (?:version |v )?1 1
mpl-2.0         | mozilla public  | mozilla public licen[sc]e (?:version |v )?2(?: 0)?
mpl             | mozilla public  | mozilla public licen[sc]e
epl-1.0         | eclipse public  | eclipse public licen[sc]e (?:version |v )?1(?: 0)?
epl-2.0         | eclipse public  | eclipse public licen[sc]e (?:version |v )?2(?: 0)?
epl             | eclipse public  | eclipse public licen[sc]e
edl-1.0         | eclipse distrib | eclipse distribution licen[sc]e(?: (?:version |v )?1(?: 0)?)?
eupl-1.2        | european union  | european union public licen[sc]e(?: (?:version |v )?1 2)?
cddl-1.0        | development and | common development and distribution licen[sc]e(?: (?:version |v )?1 0)?
cddl-1.1        | development and | common development and distribution licen[sc]e (?:version |v )?1 1
cpl-1.0         | common public l | common public licen[sc]e(?: (?:version |v )?1(?: 0)?)?
cc0-1.0         | cc0             | cc0(?: 1 0)?(?: universal)?
cc0-1.0         | creative common | creative commons (?:zero|public domain dedication)(?: v?1 0)?
cc-by-2.0       | cc by           | cc by 2 0
cc-by-3.0       | cc by           | cc by 3 0
cc-by-4.0       | cc by           | cc by 4 0
cc-by-sa-3.0    | cc by sa        | cc by sa 3 0
cc-by-sa-4.0    | cc by sa        | cc by sa 4 0
cc-by-sa        | cc by sa        | cc by sa
cc-by-nc-3.0    | cc by nc        | cc by nc 3 0
cc-by-nc-4.0    | cc by nc        | cc by nc 4 0
cc-by-nc        | cc by nc        | cc by nc
cc-by-nd-4.0    | cc by nd        | cc by nd 4 0
cc-by-nd        | cc by nd        | cc by nd
cc-by-nc-sa-4.0 | cc by nc sa     | cc by nc sa 4 0
cc-by-nc-sa     | cc by nc sa     | cc by nc sa
cc-by-nc-nd-4.0 | cc by nc nd     | cc by nc nd 4 0
cc-by-nc-nd     | cc by nc nd     | cc by nc nd
cc-by           | creative common | creative commons attribution(?: \d 0)?(?: international| unported| generic)?
cc-by-sa        | creative common | creative commons attribution share ?alike
cc-by-nc        | creative common | creative commons attribution non ?commercial
cc-by-nd        | creative common | creative commons attribution no ?deriv(?:ative)?s?
cc-by-nc-sa     | creative common | creative commons attribution non ?commercial share ?alike
cc-by-nc-nd     | creative common | creative commons attribution non ?commercial no ?deriv(?:ative)?s?
odbl-1.0        | open database l | open database licen[sc]e(?: v?1 0)?
odc-by-1.0      | open data commo | open data commons attribution licen[sc]e(?: v?1 0)?
pddl-1.0        | open data commo | open data commons public domain dedication(?: and licen[sc]e)?
cdla-permissive | community data  | community data licen[sc]e agreement permissive
cdla-sharing    | community data  | community data licen[sc]e agreement sharing
ogl-uk-3.0      | open government | open government licen[sc]e v?3(?: 0)?
ogl             | open government | open government licen[sc]e
artistic-1.0    | artistic licen  | artistic licen[sc]e 1 0
artistic-2.0    | artistic licen  | artistic licen[sc]e (?:version |v )?2(?: 0)?
artistic        | artistic licen  | artistic licen[sc]e
unlicense       | unlicense       | (?:the )?unlicense
wtfpl           | wtfpl           | wtfpl
zlib            | zlib            | zlib(?: libpng)? licen[sc]e
libpng          | libpng licen    | libpng licen[sc]e
bsl-1.0         | boost software  | boost software licen[sc]e(?: (?:version |v )?1(?: 0)?)?
busl-1.1        | business source | business source licen[sc]e(?: 1 1)?
sspl-1.0        | server side pub | server side public licen[sc]e
elastic-2.0     | elastic licen   | elastic licen[sc]e(?: 2 0)?
python-2.0      | python          | python (?:software foundation )?licen[sc]e(?: agreement)?
postgresql      | postgresql lice | postgresql licen[sc]e
php-3.01        | php licen       | php licen[sc]e(?: (?:version |v )?3 01)?
ruby            | ruby licen      | ruby licen[sc]e
openssl         | openssl licen   | openssl licen[sc]e
ms-pl           | microsoft publi | microsoft public licen[sc]e
ms-rl           | microsoft recip | microsoft reciprocal licen[sc]e
ofl-1.1         | open font licen | (?:sil )?open font licen[sc]e(?: (?:version |v )?1 1)?
ncsa            | ncsa            | (?:university of illinois )?ncsa open source licen[sc]e
w3c             | w3c             | w3c software (?:notice and )?licen[sc]e
upl-1.0         | universal permi | universal permissive licen[sc]e(?: v?1 0)?
ecl-2.0         | educational com | educational community licen[sc]e(?: v?2 0)?
osl-3.0         | open software l | open software licen[sc]e(?: v?3 0)?
afl-3.0         | academic free l | academic free licen[sc]e(?: v?3 0)?
mulan-psl-2.0   | mulan           | mulan permissive software licen[sc]e
openrail        | openrail        | (?:bigscience |creativeml )?openrail(?: \+?\+? ?m)?(?: licen[sc]e)?
openrail        | open rail       | (?:bigscience |creativeml )?open rail(?: \+?\+? ?m)?(?: licen[sc]e)?
"""

PHRASES = r"""
reserved        | rights reserved | all rights reserved
some-reserved   | rights reserved | some rights reserved
public-domain   | public domain   | (?:in|into|released to|dedicated to) the public domain
mit             | permission is h | permission is hereby granted free of charge to any person obtaining a copy
isc             | permission to u | permission to use copy modify and or distribute this software for any purpose
bsd             | redistribution  | redistribution and use in source and binary forms with or without modification
gpl             | free software   | this (?:program|library) is free software you can redistribute it and or modify it
no-warranty     | without warrant | provided (?:by \w+ )?as is (?:and )?without warrant(?:y|ies) of any kind
proprietary     | confidential    | (?:proprietary and confidential|confidential and proprietary)
proprietary     | may not be repr | may not be reproduced (?:or distributed |in any form )?without (?:prior )?(?:written )?permission
copyright       | copyright       | copyright (?:c )?(?:19|20)\d\d
"""

_GRANT = (
    r"(?:licen[sc]ed|released|distributed|published|available|provided|shared) (?:under|subject to)"
    r"(?: the)?(?: terms)?(?: and conditions)?(?: of)?(?: the)?(?: gnu)?"
)


class Rule(NamedTuple):
    """``pattern`` is tried where ``keyword`` occurs; ``priority`` goes from 1 to 3."""

    label: str
    priority: int
    keyword: str
    pattern: str


def _lines(table: str) -> list[list[str]]:
    return [[part.strip() for part in line.split(" | ")] for line in table.strip().splitlines()]


def license_rules() -> list[Rule]:
    """All rules, the most specific form of each licence first."""
    found = []
    for label, keyword, name in _lines(LICENSES):
        words = label.replace("-", " ").replace(".", " ")
        found += [
            Rule(label, 3, "spdx licen", f"spdx license identifier {words}(?: only| or later)?"),
            Rule(label, 3, keyword, f"{_GRANT} {name}"),
            Rule(label, 2, keyword, name),
        ]
    found += [Rule(label, 1, keyword, phrase) for label, keyword, phrase in _lines(PHRASES)]
    return list(dict.fromkeys(found))
