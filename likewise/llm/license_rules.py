"""Signature rules for licence mentions, matched against lower-case words joined by single spaces.

NAMES has one line per licence: label, then the expressions of its names.  Each
name gives two rules, a bare mention and a grant ("released under ..."), which
outranks it.  SHORT_FORMS says enough by itself, such as "gplv3"; GRANTED has
names that mean a licence only in a grant or before the word licence, such as
"mit".  IDENTIFIERS gives the rules for machine-readable tags and TEXTS those for
sentences of the licences' own texts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass


@dataclass(frozen=True)
class Rule:
    """``rank``: a detection inside one of a smaller rank is dropped.  ``weight``: how sure a match is.

    ``name`` is the end of the pattern that tells the rule from others, if not all of it does.
    """

    label: str
    pattern: str
    rank: int
    weight: float
    name: str = ""

    @property
    def keyword(self) -> str:
        """The longest text that every match holds, with the spaces around it: what no group, class or quantifier covers."""
        return max(_VARIABLE.split(f" {self.name or self.pattern} "), key=len)


_VARIABLE = re.compile(r"\((?:[^()]|\([^()]*\))*\)\??|\[[^]]*\](?:\{[^}]*\}|\?)?|.\?")

#: Every match of every rule holds at least one of these.
ANCHORS = ("licen", "cc by", "public domain", "permission", "warranty", "redistribut", "endorse",
           "all rights reserved", "open source agreement", "released under", "distributed under", "published under",
           "available under", "covered under", "gpl", "cc0", "bsd ")


#: Plain phrases that are always reported.
PHRASES = (("gpl", "gnu general public license"), ("apache", "apache license"),
           ("cc-by", "cc by"), ("mit", "mit license"))

NAMES = """
agpl-3.0: (?:gnu )?affero general public licen[sc]e(?: version 3| v3)?
gpl-1.0: gnu general public licen[sc]e (?:version |v)1(?: 0)?
gpl-2.0: gnu general public licen[sc]e (?:version |v)2(?: 0)?
gpl-3.0: gnu general public licen[sc]e (?:version |v)3(?: 0)?
lgpl-2.0: gnu library general public licen[sc]e(?: version 2)?
lgpl-2.1: gnu lesser general public licen[sc]e (?:version |v)2 1
lgpl-3.0: gnu lesser general public licen[sc]e (?:version |v)3(?: 0)?
gfdl: gnu free documentation licen[sc]e(?: version 1 [123])?
apache-1.1: apache (?:software )?licen[sc]e (?:version |v)?1 [01]
apache-2.0: apache (?:software )?licen[sc]e (?:version |v)?2(?: 0)?
mit: (?:the )?mit licen[sc]e; expat licen[sc]e; mit x11 licen[sc]e
mit-0: mit no attribution licen[sc]e; mit 0 licen[sc]e
isc: isc licen[sc]e; internet systems consortium licen[sc]e
bsd-1-clause: (?:bsd 1|1|one) clause (?:bsd )?licen[sc]e
bsd-2-clause: (?:bsd 2|2|two) clause (?:bsd )?licen[sc]e; simplified bsd licen[sc]e; freebsd licen[sc]e
bsd-3-clause: (?:bsd 3|3|three) clause (?:bsd )?licen[sc]e; (?:new|modified|revised) bsd licen[sc]e
bsd-4-clause: (?:bsd 4|4|four) clause (?:bsd )?licen[sc]e; original bsd licen[sc]e
bsd: bsd (?:style )?licen[sc]e
0bsd: zero clause bsd licen[sc]e; free public licen[sc]e 1 0 0
mpl-1.1: mozilla public licen[sc]e (?:version |v)?1 [01]
mpl-2.0: mozilla public licen[sc]e (?:version |v)?2(?: 0)?
epl-1.0: eclipse public licen[sc]e (?:version |v)?1(?: 0)?
epl-2.0: eclipse public licen[sc]e (?:version |v)?2(?: 0)?
edl: eclipse distribution licen[sc]e
cpl-1.0: common public licen[sc]e(?: version 1 0)?
cddl-1.0: common development and distribution licen[sc]e(?: version 1 [01])?
eupl-1.2: european union public licen[sc]e(?: v?1 [012])?
cecill: cecill(?: [abc])? (?:free software )?licen[sc]e(?: agreement)?
artistic-1.0: artistic licen[sc]e(?: 1 0)?; perl artistic licen[sc]e
artistic-2.0: artistic licen[sc]e 2 0
zlib: zlib (?:libpng )?licen[sc]e
libpng: libpng licen[sc]e(?: version 2)?
bsl-1.0: boost software licen[sc]e(?: version 1 0)?
unlicense: the unlicense; unlicense license
wtfpl: do what the (?:fuck|f) you want to public licen[sc]e
python-2.0: python software foundation licen[sc]e(?: version 2)?
php-3.01: php licen[sc]e(?: version 3 01)?
ruby: ruby licen[sc]e
postgresql: postgresql licen[sc]e
openssl: openssl licen[sc]e; ssleay licen[sc]e
curl: curl licen[sc]e
ncsa: university of illinois ncsa open source licen[sc]e; ncsa licen[sc]e
ms-pl: microsoft public licen[sc]e; ms pl licen[sc]e
ms-rl: microsoft reciprocal licen[sc]e
ofl-1.1: sil open font licen[sc]e(?: version 1 1)?; open font licen[sc]e
osl-3.0: open software licen[sc]e(?: v(?:ersion)? ?3 0)?
afl-3.0: academic free licen[sc]e(?: v(?:ersion)? ?3 0)?
upl-1.0: universal permissive licen[sc]e(?: v(?:ersion)? ?1 0)?
qpl-1.0: q public licen[sc]e
nasa-1.3: nasa open source agreement
apsl-2.0: apple public source licen[sc]e(?: version 2 0)?
blueoak-1.0.0: blue oak model licen[sc]e
mulan-2.0: mulan permissive software licen[sc]e(?: v2)?
sspl-1.0: server side public licen[sc]e(?: v(?:ersion)? ?1)?
busl-1.1: business source licen[sc]e(?: 1 1)?
elastic-2.0: elastic licen[sc]e(?: 2 0)?
polyform: polyform (?:noncommercial|small business|shield|strict) licen[sc]e
odbl-1.0: open database licen[sc]e
odc-by-1.0: open data commons attribution licen[sc]e
pddl-1.0: public domain dedication and licen[sc]e
openrail: (?:creativeml |bigscience )?open ?rail(?: m)? licen[sc]e
llama: llama (?:2|3|3 1|3 2|3 3|4) community licen[sc]e(?: agreement)?
cc-by-sa: creative commons attribution share ?alike (?:[1-4] [05] )?(?:international |unported |generic )?licen[sc]e
cc-by-nc: creative commons attribution non ?commercial (?:[1-4] [05] )?(?:international |unported )?licen[sc]e
cc-by-nd: creative commons attribution no ?deriv(?:ative|ative work)?s (?:[1-4] [05] )?(?:international )?licen[sc]e
cc-by: creative commons attribution (?:[1-4] [05] )?(?:international |unported |generic )?licen[sc]e
cc0: creative commons zero (?:v?1 0 )?(?:universal )?licen[sc]e
creative-commons: creative commons licen[sc]e
proprietary: end user licen[sc]e agreement; commercial licen[sc]e; proprietary licen[sc]e
"""

#: Short forms that mean a licence wherever they stand.
SHORT_FORMS = """
agpl-3.0: agpl(?:(?: version| v|v)? ?3(?: 0)?)?
gpl-1.0: gpl(?: version| v|v)? ?1(?: 0)?
gpl-2.0: gpl(?: version| v|v)? ?2(?: 0)?
gpl-3.0: gpl(?: version| v|v)? ?3(?: 0)?
lgpl-2.0: lgpl(?: version| v|v)? ?2(?: 0)?
lgpl-2.1: lgpl(?: version| v|v)? ?2 1
lgpl-3.0: lgpl(?: version| v|v)? ?3(?: 0)?
bsd-2-clause: bsd (?:2|two) clause
bsd-3-clause: bsd (?:3|three) clause
bsd-4-clause: bsd (?:4|four) clause
cc0: cc0(?: v?1 0)?(?: universal)?
cc-by-nc-sa: cc by nc sa(?: [1-4] [05])?
cc-by-nc-nd: cc by nc nd(?: [1-4] [05])?
cc-by-nc: cc by nc(?: [1-4] [05])?
cc-by-sa: cc by sa(?: [1-4] [05])?
cc-by-nd: cc by nd(?: [1-4] [05])?
cc-by: cc by(?: [1-4] [05])?
"""

#: Names that are licences only after words such as "released under", or before the word licence.
GRANTED = """
gpl: gpl
lgpl: lgpl
apache: apache
apache-2.0: apache(?: version| v|v)? ?2(?: 0)?
apache-1.1: apache(?: version| v|v)? ?1 1
mit: mit
mit-0: mit 0
isc: isc
bsd: bsd
bsd-2-clause: (?:2|two) clause bsd; simplified bsd
bsd-3-clause: (?:3|three) clause bsd; (?:new|modified|revised) bsd
0bsd: 0bsd
mpl-1.1: mpl(?: version| v|v)? ?1 1
mpl-2.0: mpl(?:(?: version| v|v)? ?2(?: 0)?)?
epl-1.0: epl(?: version| v|v)? ?1(?: 0)?
epl-2.0: epl(?: version| v|v)? ?2(?: 0)?
cddl-1.0: cddl(?: ?v?1(?: [01])?)?
eupl-1.2: eupl(?: ?v?1 [012])?
artistic-2.0: artistic 2 0
zlib: zlib
bsl-1.0: bsl 1 0; boost 1 0
busl-1.1: busl(?: 1 1)?; bsl 1 1
unlicense: unlicense
wtfpl: wtfpl
python-2.0: psf
ms-pl: ms pl
ofl-1.1: ofl(?: ?v?1 1)?
gfdl: gfdl(?: ?v?1 [123])?
sspl-1.0: sspl(?: ?v?1)?
odbl-1.0: odbl(?: ?v?1 0)?
creative-commons: creative commons
cc-by: creative commons attribution(?: [1-4] [05])?
cc-by-sa: creative commons attribution share ?alike(?: [1-4] [05])?
cc-by-nc: creative commons attribution non ?commercial(?: [1-4] [05])?
cc0: creative commons zero(?: v?1 0)?
"""

#: Licence identifiers as they stand after "SPDX-License-Identifier:".
IDENTIFIERS = """
0bsd afl-3.0 agpl-3.0 apache-1.1 apache-2.0 apsl-2.0 artistic-1.0 artistic-2.0 blueoak-1.0.0 bsd-1-clause
bsd-2-clause bsd-3-clause bsd-4-clause bsl-1.0 busl-1.1 cc-by-3.0 cc-by-4.0 cc-by-nc-4.0 cc-by-nc-sa-4.0
cc-by-nd-4.0 cc-by-sa-3.0 cc-by-sa-4.0 cc0-1.0 cddl-1.0 cecill-2.1 cpl-1.0 ecl-2.0 elastic-2.0 epl-1.0 epl-2.0
eupl-1.2 gfdl-1.3 gpl-1.0 gpl-2.0 gpl-3.0 isc lgpl-2.0 lgpl-2.1 lgpl-3.0 libpng-2.0 mit mit-0 mpl-1.1 mpl-2.0
ms-pl ms-rl ncsa odbl-1.0 ofl-1.1 openssl osl-3.0 php-3.01 postgresql python-2.0 ruby sspl-1.0 unlicense upl-1.0
vim w3c wtfpl x11 zlib
"""

TEXTS = """
mit: permission is hereby granted free of charge to any person obtaining a copy of this software
isc: permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee
bsd: redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause: may be used to endorse or promote products derived from this software
gpl: this program is free software you can redistribute it and or modify it
lgpl: this library is free software you can redistribute it and or modify it
gpl: this program comes with absolutely no warranty
mpl-2.0: this source code form is subject to the terms of the mozilla public license v 2 0
apache-2.0: you may not use this file except in compliance with the license
zlib: this software is provided as is without any express or implied warranty
unlicense: this is free and unencumbered software released into the public domain
bsl-1.0: permission is hereby granted free of charge to any person or organization obtaining a copy
public-domain: (?:released|dedicated|placed|is) (?:in|into|to) the public domain
public-domain: public domain (?:dedication|work|mark)
proprietary: all rights reserved
proprietary: may not be (?:copied|reproduced|redistributed)[a-z ]{0,60} without permission
"""

_GRANT = (r"(?:licen[sc]ed|released|distributed|published|available|covered) under (?:the )?"
          r"(?:terms (?:and conditions )?of )?(?:the )?(?:an? )?(?:gnu )?")


def _lines(table: str) -> list[list[str]]:
    return [line.split(": ", 1) for line in table.strip().splitlines()]


def signature_rules() -> tuple[Rule, ...]:
    """All rules in order of rank: identifiers, licence texts, grants, names."""
    rules = []
    for label in IDENTIFIERS.split():
        words = label.replace("-", " ").replace(".", " ")
        rules.append(Rule(label, f"spdx licen[sc]e identifier {words}(?: only| or later)?", 0, 1.0))
    rules += [Rule(label, pattern, 1, 0.9) for label, pattern in _lines(TEXTS)]
    for label, rest in _lines(NAMES) + _lines(SHORT_FORMS):
        for name in rest.split("; "):
            rules.append(Rule(label, _GRANT + name, 2, 0.95, name))
            rules.append(Rule(label, name, 3, 0.7))
    for label, rest in _lines(GRANTED):
        for name in rest.split("; "):
            rules.append(Rule(label, _GRANT + name, 2, 0.95, name))
            rules.append(Rule(label, f"{name} licen[sc]e", 3, 0.7))
    return tuple(rules)
