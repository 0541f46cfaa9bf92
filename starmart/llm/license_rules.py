"""Signatures of software and content licences, as regular expressions over normalised words.

Texts are matched with A-Z lower-cased and one space between words.  Each line
of ``NAMES`` is a label, a word that every match contains, and the forms of
the licence's name; ``SPELLINGS`` are further names and versions as people write
them.  A name counts more after words that grant it.  ``IDENTIFIERS`` are the
values of machine-readable tags, and ``CLAUSES`` and ``NOTICES`` are wordings of
licence texts and notices.
"""

from __future__ import annotations

import re

NAMES = """
agpl | affero | (?:gnu )?affero general public licen[cs]e(?: version)?(?: v?3)?
agpl | agpl | agpl(?: v?3)?(?: 0)?(?: only| or later)?
agpl | agplv3 | agplv3
lgpl | lesser | (?:gnu )?lesser general public licen[cs]e(?: version)?(?: v?[23])?(?: [01])?
lgpl | library | gnu library general public licen[cs]e(?: version)?(?: v?2)?
lgpl | lgpl | lgpl(?: v?[23])?(?: [01])?(?: only| or later)?
gpl | gnu | gnu general public licen[cs]e(?: version)?(?: v?[123])?(?: 0)?
gpl | gpl | (?:gnu )?gpl(?: version)?(?: v?[123])?(?: 0)?(?: only| or later)?
gpl | gplv2 | gplv2
gpl | gplv3 | gplv3
gfdl | documentation | gnu free documentation licen[cs]e(?: version)?(?: 1 [123])?
gfdl | gfdl | gfdl(?: 1 [123])?
apache | apache | apache(?: software)? licen[cs]e(?: version)?(?: v?[12])?(?: [01])?
apache | apache | apache 2(?: 0)?
mit | mit | mit licen[cs]e
mit | expat | expat licen[cs]e
x11 | x11 | x11 licen[cs]e
bsd | bsd | (?:new |modified |simplified |original |revised )?bsd(?: style)? licen[cs]e
bsd | bsd | (?:[0234]|zero|two|three|four) clause bsd(?: licen[cs]e)?
bsd | bsd | bsd [0234] clause(?: licen[cs]e)?
isc | isc | isc licen[cs]e
mpl | mozilla | mozilla public licen[cs]e(?: version)?(?: v?[12])?(?: [01])?
mpl | mpl | mpl [12] [01]
epl | eclipse | eclipse public licen[cs]e(?: version)?(?: v?[12])?(?: 0)?
epl | epl | epl [12] 0
edl | eclipse | eclipse distribution licen[cs]e
cddl | cddl | cddl(?: 1 [01])?
cddl | distribution | common development and distribution licen[cs]e
cpl | common | common public licen[cs]e(?: version)?(?: 1 0)?
cpal | attribution | common public attribution licen[cs]e
eupl | european | european union public licen[cs]e
eupl | eupl | eupl(?: v?1)?(?: [0-2])?
artistic | artistic | (?:perl )?artistic licen[cs]e(?: version)?(?: [12])?(?: 0)?
boost | boost | boost software licen[cs]e(?: version)?(?: 1 0)?
zlib | zlib | zlib(?: libpng)? licen[cs]e
libpng | libpng | libpng licen[cs]e
ms-pl | microsoft | microsoft public licen[cs]e
ms-rl | microsoft | microsoft reciprocal licen[cs]e
python | python | python(?: software foundation)? licen[cs]e
psf | psf | psf licen[cs]e(?: agreement)?
php | php | php licen[cs]e(?: version)?(?: 3)?(?: 01?)?
ruby | ruby | ruby licen[cs]e
openssl | openssl | openssl licen[cs]e
postgresql | postgresql | postgresql licen[cs]e
ofl | font | (?:sil )?open font licen[cs]e(?: version)?(?: 1 1)?
ofl | ofl | ofl 1 1
unlicense | unlicense | (?:the )?unlicense
wtfpl | wtfpl | wtfpl
cc0 | cc0 | cc0(?: 1 0)?(?: universal)?
cc0 | zero | creative commons zero
cc-by-nc-nd | cc | cc by nc nd(?: [1-4] [05])?
cc-by-nc-sa | cc | cc by nc sa(?: [1-4] [05])?
cc-by-nc | cc | cc by nc(?: [1-4] [05])?
cc-by-nd | cc | cc by nd(?: [1-4] [05])?
cc-by-sa | cc | cc by sa(?: [1-4] [05])?
cc-by | cc | cc by(?: [1-4] [05])?
cc-by-nc-nd | noderivatives | creative commons attribution noncommercial noderivatives
cc-by-nc-sa | noncommercial | creative commons attribution noncommercial share ?alike
cc-by-nc | noncommercial | creative commons attribution noncommercial
cc-by-nd | noderivatives | creative commons attribution noderivatives
cc-by-sa | sharealike | creative commons attribution sharealike
cc-by | creative | creative commons attribution(?: [1-4] [05])?(?: international)?(?: licen[cs]e)?
odbl | odbl | odbl(?: 1 0)?
odbl | database | open(?: data commons)? database licen[cs]e
odc-by | commons | open data commons attribution licen[cs]e
pddl | dedication | public domain dedication and licen[cs]e
sspl | side | server side public licen[cs]e
elastic | elastic | elastic licen[cs]e(?: 2 0)?
busl | business | business source licen[cs]e(?: 1 1)?
osl | osl | osl 3 0
osl | open | open software licen[cs]e(?: version)?(?: 3 0)?
afl | academic | academic free licen[cs]e(?: version)?(?: 3 0)?
qpl | q | q public licen[cs]e
ncsa | ncsa | (?:university of illinois )?ncsa(?: open source)? licen[cs]e
upl | universal | universal permissive licen[cs]e
vim | vim | vim licen[cs]e
w3c | w3c | w3c(?: software)?(?: notice and)? licen[cs]e
ogl | government | open government licen[cs]e(?: v?[123])?(?: 0)?
rail | rail | (?:open|responsible ai|big ?science)(?: [a-z]+)? rail(?: m)?(?: licen[cs]e)?
"""

# Priority, label, required word and wording; a lower priority wins.
CLAUSES = """
4 | mit | hereby | permission is hereby granted free of charge to any person obtaining a copy
4 | isc | distribute | permission to use copy modify and or distribute this software for any purpose
4 | bsd | redistribution | redistribution and use in source and binary forms with or without modification
4 | gpl | redistribute | you can redistribute it and or modify it under the terms of the gnu general public licen[cs]e
4 | boost | boost | distributed under the boost software licen[cs]e
4 | zlib | altered | altered source versions must be plainly marked as such
4 | unlicense | unencumbered | free and unencumbered software released into the public domain
4 | public-domain | dedicated | dedicated to the public domain
4 | public-domain | domain | (?:placed|released|is) (?:in|into|in to) the public domain
5 | proprietary | reserved | all rights reserved
5 | proprietary | droits | tous droits réservés
5 | proprietary | reservados | todos los derechos reservados
5 | proprietary | vorbehalten | alle rechte vorbehalten
5 | proprietary | confidential | proprietary and confidential
"""

# Label and tag values.
IDENTIFIERS = """
mit | MIT, MIT-0, MIT-CMU, MIT-Modern-Variant, MIT-feh, MITNFA
x11 | X11, X11-distribute-modifications-variant
isc | ISC
zlib | Zlib, zlib-acknowledgement
libpng | Libpng, libpng-2.0
boost | BSL-1.0
bsd | 0BSD, BSD-1-Clause, BSD-2-Clause, BSD-2-Clause-Patent, BSD-3-Clause, BSD-3-Clause-Clear, BSD-3-Clause-LBNL, BSD-4-Clause, BSD-4-Clause-UC, BSD-Source-Code
apache | Apache-1.0, Apache-1.1, Apache-2.0
gpl | GPL-1.0, GPL-1.0-only, GPL-1.0-or-later, GPL-2.0, GPL-2.0-only, GPL-2.0-or-later, GPL-3.0, GPL-3.0-only, GPL-3.0-or-later
lgpl | LGPL-2.0, LGPL-2.0-only, LGPL-2.0-or-later, LGPL-2.1, LGPL-2.1-only, LGPL-2.1-or-later, LGPL-3.0, LGPL-3.0-only, LGPL-3.0-or-later
agpl | AGPL-1.0, AGPL-1.0-only, AGPL-1.0-or-later, AGPL-3.0, AGPL-3.0-only, AGPL-3.0-or-later
gfdl | GFDL-1.1, GFDL-1.1-only, GFDL-1.1-or-later, GFDL-1.2, GFDL-1.2-only, GFDL-1.2-or-later, GFDL-1.3, GFDL-1.3-only, GFDL-1.3-or-later
mpl | MPL-1.0, MPL-1.1, MPL-2.0, MPL-2.0-no-copyleft-exception
epl | EPL-1.0, EPL-2.0
cddl | CDDL-1.0, CDDL-1.1
cpl | CPL-1.0
cpal | CPAL-1.0
eupl | EUPL-1.0, EUPL-1.1, EUPL-1.2
artistic | Artistic-1.0, Artistic-1.0-Perl, Artistic-1.0-cl8, Artistic-2.0
ms-pl | MS-PL
ms-rl | MS-RL
python | Python-2.0, Python-2.0.1, CNRI-Python
psf | PSF-2.0
php | PHP-3.0, PHP-3.01
ruby | Ruby
openssl | OpenSSL
postgresql | PostgreSQL
ofl | OFL-1.0, OFL-1.1, OFL-1.1-RFN, OFL-1.1-no-RFN
unlicense | Unlicense
wtfpl | WTFPL
cc0 | CC0-1.0
cc-by | CC-BY-1.0, CC-BY-2.0, CC-BY-2.5, CC-BY-3.0, CC-BY-4.0
cc-by-sa | CC-BY-SA-1.0, CC-BY-SA-2.0, CC-BY-SA-2.5, CC-BY-SA-3.0, CC-BY-SA-4.0
cc-by-nd | CC-BY-ND-2.0, CC-BY-ND-3.0, CC-BY-ND-4.0
cc-by-nc | CC-BY-NC-2.0, CC-BY-NC-3.0, CC-BY-NC-4.0
cc-by-nc-sa | CC-BY-NC-SA-2.0, CC-BY-NC-SA-3.0, CC-BY-NC-SA-4.0
cc-by-nc-nd | CC-BY-NC-ND-2.0, CC-BY-NC-ND-3.0, CC-BY-NC-ND-4.0
odbl | ODbL-1.0
odc-by | ODC-By-1.0
pddl | PDDL-1.0
sspl | SSPL-1.0
elastic | Elastic-2.0
busl | BUSL-1.1
osl | OSL-1.0, OSL-2.0, OSL-2.1, OSL-3.0
afl | AFL-2.0, AFL-2.1, AFL-3.0
qpl | QPL-1.0
ncsa | NCSA
upl | UPL-1.0
vim | Vim
w3c | W3C, W3C-19980720, W3C-20150513
ogl | OGL-UK-1.0, OGL-UK-2.0, OGL-UK-3.0
"""

# Label and names as written.
SPELLINGS = """
gpl | GPLv1, GPLv2+, GPLv3+, GPLv2.0, GPLv3.0, GPL2, GPL3, GNU GPLv2, GNU GPLv3, GNU Public License
lgpl | LGPLv2, LGPLv2.1, LGPLv3, LGPLv3.0, LGPL2, LGPL2.1, LGPL3, GNU LGPLv3, GNU Lesser GPL, GNU Library GPL
agpl | AGPLv3.0, AGPL3, GNU AGPLv3, GNU Affero GPL
gfdl | GFDLv1.2, GFDLv1.3, GNU FDL
apache | ASL 2.0, ALv2, Apachev2, Apache v2, Apache v2.0, Apache2
mpl | MPLv1.1, MPLv2, MPLv2.0, MPL2, MPL 2
epl | EPLv1, EPLv2, EPLv1.0, EPLv2.0
cddl | CDDLv1, CDDLv1.0, CDDLv1.1
eupl | EUPLv1.1, EUPLv1.2
mit | MIT/X11, MIT-licensed, MIT style license
bsd | BSD-licensed, BSD-2, BSD-3, FreeBSD License, NetBSD License, OpenBSD License
isc | ISC-licensed
boost | Boost License, BSL 1.0
artistic | Artistic 2.0, Artistic-2
ofl | OFLv1.1, SIL OFL
cc0 | CC-Zero, CC Zero 1.0
cc-by-nc-nd | Creative Commons Attribution-NonCommercial-NoDerivs, Creative Commons Attribution-NonCommercial-NoDerivative Works, Creative Commons BY-NC-ND, Creative Commons Attribution Non-Commercial No-Derivatives
cc-by-nc-sa | Creative Commons BY-NC-SA, Creative Commons Attribution Non-Commercial Share-Alike, Creative Commons Attribution Non-Commercial ShareAlike
cc-by-nc | Creative Commons BY-NC, Creative Commons Attribution Non-Commercial
cc-by-nd | Creative Commons Attribution-NoDerivs, Creative Commons Attribution No-Derivatives, Creative Commons BY-ND
cc-by-sa | Creative Commons Attribution Share-Alike, Creative Commons BY-SA
cc-by | Creative Commons BY
"""

# Label and a wording of the licence's text or usual notice.
NOTICES = """
mit | The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software
mit | to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software
isc | provided that the above copyright notice and this permission notice appear in all copies
bsd | Redistributions of source code must retain the above copyright notice
bsd | Redistributions in binary form must reproduce the above copyright notice
bsd | may be used to endorse or promote products derived from this software without specific prior written permission
bsd | All advertising materials mentioning features or use of this software must display the following acknowledgement
apache | you may not use this file except in compliance with the License
apache | Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements
apache | www.apache.org/licenses/LICENSE-2.0
gpl | You should have received a copy of the GNU General Public License along with this program
gpl | www.gnu.org/licenses/gpl
lgpl | You should have received a copy of the GNU Lesser General Public License along with this library
lgpl | www.gnu.org/licenses/lgpl
agpl | You should have received a copy of the GNU Affero General Public License along with this program
agpl | www.gnu.org/licenses/agpl
gfdl | with no Invariant Sections, no Front-Cover Texts, and no Back-Cover Texts
mpl | This Source Code Form is subject to the terms of the Mozilla Public License
mpl | mozilla.org/MPL/2.0
epl | This program and the accompanying materials are made available under the terms of the Eclipse Public License
epl | www.eclipse.org/legal/epl
zlib | The origin of this software must not be misrepresented
zlib | This notice may not be removed or altered from any source distribution
boost | www.boost.org/LICENSE_1_0.txt
wtfpl | You just do what the fuck you want to
unlicense | Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software
artistic | under the same terms as Perl itself
openssl | This product includes software developed by the OpenSSL Project
php | This product includes PHP software
ofl | scripts.sil.org/OFL
cc0 | creativecommons.org/publicdomain/zero
public-domain | creativecommons.org/publicdomain/mark
cc-by | creativecommons.org/licenses/by
cc-by-sa | creativecommons.org/licenses/by-sa
cc-by-nd | creativecommons.org/licenses/by-nd
cc-by-nc | creativecommons.org/licenses/by-nc
cc-by-nc-sa | creativecommons.org/licenses/by-nc-sa
cc-by-nc-nd | creativecommons.org/licenses/by-nc-nd
odbl | opendatacommons.org/licenses/odbl
"""

GRANT = r"(?:licen[cs]ed|released|distributed|available|published|provided|covered) (?:under|by) (?:the )?" \
        r"(?:terms of (?:the )?)?"
TAG = "spdx licen[cs]e identifier "


def license_rules() -> list[tuple[int, str, str, str]]:
    """(priority, label, required word, pattern) of every signature, in order of priority."""
    rules = []
    spellings = [(label, _rarest(name), _plain(name)) for label, name in written(SPELLINGS)]
    for label, word, name in [*_rows(NAMES), *spellings]:
        rules += [(2, label, word, GRANT + name), (3, label, word, name)]
    rules += [(1, label, "spdx", TAG + _plain(name)) for label, name in written(IDENTIFIERS)]
    rules += [(4, label, _rarest(text), _plain(text)) for label, text in _rows(NOTICES)]
    return sorted([*rules, *((int(p), label, word, text) for p, label, word, text in _rows(CLAUSES))],
                  key=lambda r: r[0])


def written(table: str) -> list[tuple[str, str]]:
    """(label, name) for every name of a table that lists several in a line."""
    return [(label, name) for label, names in _rows(table) for name in names.split(", ")]


def _plain(text: str) -> str:
    return re.sub("[^0-9a-z]+", " ", text.lower()).strip()


def _rarest(text: str) -> str:
    """The longest word, which few other texts contain, apart from those that all licences use."""
    words = _plain(text).split()
    return max([w for w in words if w not in ("license", "licensed", "public")] or words, key=len)


def _rows(table: str) -> list[list[str]]:
    return [[cell.strip() for cell in line.split(" | ")] for line in table.strip().splitlines()]
