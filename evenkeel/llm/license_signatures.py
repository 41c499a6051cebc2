"""Signatures of licenses: label, weight and pattern, the more telling first.

Patterns are regular expressions over lower-case words joined by single
spaces, so ``GPL-3.0`` reads ``gpl 3 0``.  The first word of a pattern is
literal and seldom used otherwise; only where a text has that word is the
pattern tried.  Labels are SPDX identifiers in lower case, or a family's name
where no version is told.  The weight says how far the words alone show that
the license applies.
"""

from __future__ import annotations

import re

SIGNATURES = """
agpl-3.0-only              1.00 spdx license identifier agpl 3 0( only)?
agpl-3.0-or-later          1.00 spdx license identifier agpl 3 0 or later
gpl-2.0-or-later           1.00 spdx license identifier gpl 2 0 or later
gpl-2.0-only               1.00 spdx license identifier gpl 2 0( only)?
gpl-3.0-or-later           1.00 spdx license identifier gpl 3 0 or later
gpl-3.0-only               1.00 spdx license identifier gpl 3 0( only)?
lgpl-2.1-or-later          1.00 spdx license identifier lgpl 2 1 or later
lgpl-2.1-only              1.00 spdx license identifier lgpl 2 1( only)?
lgpl-3.0-or-later          1.00 spdx license identifier lgpl 3 0 or later
lgpl-3.0-only              1.00 spdx license identifier lgpl 3 0( only)?
apache-2.0                 1.00 spdx license identifier apache 2 0
mit                        1.00 spdx license identifier mit
mit-0                      1.00 spdx license identifier mit 0
bsd-2-clause               1.00 spdx license identifier bsd 2 clause
bsd-3-clause               1.00 spdx license identifier bsd 3 clause
0bsd                       1.00 spdx license identifier 0bsd
isc                        1.00 spdx license identifier isc
mpl-2.0                    1.00 spdx license identifier mpl 2 0
epl-1.0                    1.00 spdx license identifier epl 1 0
epl-2.0                    1.00 spdx license identifier epl 2 0
cddl-1.0                   1.00 spdx license identifier cddl 1 0
unlicense                  1.00 spdx license identifier unlicense
cc0-1.0                    1.00 spdx license identifier cc0 1 0
cc-by-4.0                  1.00 spdx license identifier cc by 4 0
cc-by-sa-4.0               1.00 spdx license identifier cc by sa 4 0
bsl-1.0                    1.00 spdx license identifier bsl 1 0
zlib                       1.00 spdx license identifier zlib
wtfpl                      1.00 spdx license identifier wtfpl
mit                        0.95 permission is hereby granted free of charge to any person obtaining a copy of this software
isc                        0.95 permission to use copy modify and or distribute this software for any purpose
hpnd                       0.95 permission to use copy modify and distribute this software and its documentation
ofl-1.1                    0.95 permission is hereby granted free of charge to any person obtaining a copy of the font software
bsd                        0.95 redistribution and use in source and binary forms with or without modification
bsd-3-clause               0.95 neither the name of( [^ ]+){1,8} nor the names of its contributors may be used
apache-2.0                 0.95 unless required by applicable law or agreed to in writing software distributed under the license
apache-2.0                 0.95 except in compliance with the license
gpl                        0.95 program is free software you can redistribute it and or modify it
lgpl                       0.95 library is free software you can redistribute it and or modify it
gpl                        0.90 everyone is permitted to copy and distribute verbatim copies of this license document
mpl-2.0                    0.95 source code form is subject to the terms of the mozilla public license v 2 0
unlicense                  0.95 unencumbered software released into the public domain
zlib                       0.95 software is provided as is without any express or implied warranty in no event will the authors
bsl-1.0                    0.95 permission is hereby granted free of charge to any person or organization obtaining a copy of the software
wtfpl                      0.95 fuck you want to public license
cc0-1.0                    0.90 extent possible under law( [^ ]+){1,12} waived all copyright
json                       0.90 shall be used for good not evil
beerware                   0.90 retain this notice you can do whatever you want with this stuff
agpl-3.0                   0.90 gnu affero general public license( version| v)? 3( 0)?
agpl-3.0                   0.90 gnu agpl ?v?( version)? ?3( 0)?
agpl                       0.80 gnu affero general public license
lgpl-2.0                   0.90 gnu library general public license( version| v)? 2( 0)?
lgpl-2.1                   0.90 gnu lesser general public license( version| v)? 2 1
lgpl-3.0                   0.90 gnu lesser general public license( version| v)? 3( 0)?
lgpl                       0.80 gnu (lesser|library) general public license
lgpl-3.0                   0.90 gnu lgpl( version| v)? ?v?3( 0)?
lgpl                       0.80 gnu lgpl
gpl-1.0                    0.90 gnu general public license( version| v)? 1( 0)?
gpl-2.0-or-later           0.90 gnu general public license( version| v)? 2( 0)? or( [^ ]+){0,4} later( version)?
gpl-2.0                    0.90 gnu general public license( version| v)? 2( 0)?
gpl-3.0-or-later           0.90 gnu general public license( version| v)? 3( 0)? or( [^ ]+){0,4} later( version)?
gpl-3.0                    0.90 gnu general public license( version| v)? 3( 0)?
gpl-2.0                    0.90 gnu general public license v2( 0)?
gpl-3.0                    0.90 gnu general public license v3( 0)?
gpl                        0.80 gnu general public license
gpl-2.0                    0.90 gnu gpl( version| v)? ?v?2( 0)?
gpl-3.0                    0.90 gnu gpl( version| v)? ?v?3( 0)?
gpl                        0.80 gnu gpl
gfdl-1.1                   0.90 gnu free documentation license( version| v)? 1 1
gfdl-1.2                   0.90 gnu free documentation license( version| v)? 1 2
gfdl-1.3                   0.90 gnu free documentation license( version| v)? 1 3
gfdl                       0.80 gnu free documentation license
fsfap                      0.80 gnu all permissive license
agpl-3.0                   0.80 agpl( version| v)? ?v?3( 0)?
agpl-3.0                   0.80 agplv3
agpl                       0.60 agpl( licen[cs]ed?)
lgpl-2.1                   0.80 lgpl( version| v)? 2 1
lgpl-3.0                   0.80 lgpl( version| v)? 3( 0)?
lgpl-3.0                   0.80 lgplv3
lgpl                       0.60 lgpl( licen[cs]ed?)?
gpl-2.0                    0.80 gpl( version| v)? 2( 0)?
gpl-3.0                    0.80 gpl( version| v)? 3( 0)?
gpl-2.0                    0.80 gplv2( or later)?
gpl-3.0                    0.80 gplv3( or later)?
gpl                        0.60 gpl( licen[cs]ed?)?
apache-1.1                 0.90 apache( software)? license( version| v)? 1 1
apache-1.0                 0.90 apache( software)? license( version| v)? 1 0
apache-2.0                 0.90 apache( software)? license( version| v)? 2( 0)?
apache-2.0                 0.80 apache (version |v )?2 0( license)?
apache                     0.80 apache( software)? licen[cs]ed?
mit-0                      0.90 mit no attribution( license)?
x11                        0.80 mit x11( license)?
x11                        0.80 x11 license
mit                        0.80 mit licen[cs]ed?
mit                        0.80 mit style license
mit                        0.70 expat license
0bsd                       0.90 0bsd( license)?
0bsd                       0.90 bsd zero clause license
bsd-2-clause               0.90 bsd (2|two) clause( license)?
bsd-3-clause               0.90 bsd (3|three) clause( license)?
bsd-4-clause               0.90 bsd (4|four) clause( license)?
bsd-2-clause               0.90 simplified bsd license
bsd-2-clause               0.90 freebsd license
bsd-3-clause               0.90 (new|modified|revised) bsd license
bsd                        0.80 bsd( style)? licen[cs]ed?
isc                        0.80 isc license
zlib                       0.80 zlib( libpng)? license
libpng-2.0                 0.80 libpng license
mpl-1.0                    0.90 mozilla public license( version| v)? 1 0
mpl-1.1                    0.90 mozilla public license( version| v)? 1 1
mpl-2.0                    0.90 mozilla public license( version| v)? 2( 0)?
mpl                        0.80 mozilla public license
mpl-2.0                    0.80 mpl( version| v)? 2( 0)?
epl-1.0                    0.90 eclipse public license( version| v)? 1( 0)?
epl-2.0                    0.90 eclipse public license( version| v)? 2( 0)?
epl                        0.80 eclipse public license
edl-1.0                    0.80 eclipse distribution license( version| v)?( 1 0)?
cpl-1.0                    0.80 common public license( version| v)?( 1 0)?
cddl-1.1                   0.90 common development and distribution license( version| v)? 1 1
cddl-1.0                   0.80 common development and distribution license( version| v)?( 1 0)?
ipl-1.0                    0.80 ibm public license( version| v)?( 1 0)?
eupl-1.1                   0.90 european union public licen[cs]e( version| v)? 1 1
eupl-1.2                   0.80 european union public licen[cs]e( version| v)?( 1 2)?
eupl-1.2                   0.80 eupl( version| v)?( 1 2)?
cecill-2.1                 0.80 cecill( version| v)?( 2 1)?
artistic-1.0               0.90 artistic license( version| v)? 1( 0)?
artistic-2.0               0.90 artistic license( version| v)? 2( 0)?
artistic                   0.80 artistic license
artistic                   0.80 perl artistic license
bsl-1.0                    0.80 boost software license( version| v)?( 1 0)?
psf-2.0                    0.80 python software foundation license( version| v)?( 2)?
ruby                       0.70 ruby license
php-3.01                   0.80 php license( version| v)?( 3 01)?
openssl                    0.80 openssl license
ncsa                       0.80 university of illinois ncsa open source license
ms-pl                      0.80 microsoft public license
ms-rl                      0.80 microsoft reciprocal license
osl-3.0                    0.80 open software license( version| v)?( 3 0)?
afl-3.0                    0.80 academic free license( version| v)?( 3 0)?
ofl-1.1                    0.80 sil open font license( version| v)?( 1 1)?
odbl-1.0                   0.80 open database license( version| v)?( 1 0)?
odc-by-1.0                 0.80 open data commons attribution license
pddl-1.0                   0.80 public domain dedication and license
unlicense                  0.80 unlicense
wtfpl                      0.80 wtfpl
busl-1.1                   0.80 business source license( version| v)?( 1 1)?
sspl-1.0                   0.80 server side public license( version| v)?( 1)?
elastic-2.0                0.80 elastic license( version| v)?( 2( 0)?)?
openrail                   0.80 (open rail|openrail)( m)?( license)?
ogl-uk-3.0                 0.80 open government licence( version| v)?( 3 0)?
cc0-1.0                    0.90 cc0( 1 0)?
cc0-1.0                    0.90 cc zero( 1 0)?
cc-by-nc-nd-4.0            0.90 cc by nc nd 4 0
cc-by-nc-nd                0.80 cc by nc nd( [1-3] [05])?
cc-by-nc-sa-4.0            0.90 cc by nc sa 4 0
cc-by-nc-sa                0.80 cc by nc sa( [1-3] [05])?
cc-by-nc-4.0               0.90 cc by nc 4 0
cc-by-nc                   0.80 cc by nc( [1-3] [05])?
cc-by-nd-4.0               0.90 cc by nd 4 0
cc-by-nd                   0.80 cc by nd( [1-3] [05])?
cc-by-sa-4.0               0.90 cc by sa 4 0
cc-by-sa                   0.80 cc by sa( [1-3] [05])?
cc-by-4.0                  0.90 cc by 4 0
cc-by                      0.80 cc by( [1-3] [05])?
cc-by-nc-nd                0.90 creative commons attribution non ?commercial no ?deriv(atives|s)
cc-by-nc-sa                0.90 creative commons attribution non ?commercial share ?alike
cc-by-nc                   0.90 creative commons attribution non ?commercial
cc-by-nd                   0.90 creative commons attribution no ?deriv(atives|s)
cc-by-sa                   0.90 creative commons attribution share ?alike
cc-by                      0.90 creative commons attribution
cc0-1.0                    0.90 creative commons zero
cc                         0.60 creative commons licen[cs]ed?
cc                         0.70 creativecommons org licenses
cc0-1.0                    0.80 creativecommons org publicdomain zero
public-domain              0.70 (dedicated to|released into|placed in) the public domain
proprietary                0.50 rights reserved
proprietary                0.70 proprietary and confidential
"""


def signatures() -> list[tuple[str, float, str, str]]:
    """Label, weight, first word and pattern of every signature, in order; a choice of first words gives one each."""
    out = []
    for line in SIGNATURES.strip().splitlines():
        label, weight, pattern = line.split(None, 2)
        choices, rest = pattern[1:].split(")", 1) if pattern.startswith("(") else (None, "")
        for whole in [c + rest for c in choices.split("|")] if choices else [pattern]:
            out.append((label, float(weight), re.match("[^ (]+", whole)[0], whole))
    return out
