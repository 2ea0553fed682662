"""Regex rules for detecting licenses and rights statements.

Patterns run on normalized text: lowercase words joined by single spaces, without ASCII punctuation,
so "GPL-2.0" becomes "gpl 2 0". They match whole words only. Keywords act as a prefilter: a rule
runs only on texts that contain one of its keywords, so every match must include at least one.
"""

from typing import NamedTuple


class Rule(NamedTuple):
    """A detection rule for the license `label`, with a match confidence from 0 to 1."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    confidence: float


_LICENSE = "licen[sc]e"
_ANY_LICENSE = "license licence"
_VERSION_PREFIX = "(?:version |ver |v ?)?"
_PUBLIC_LICENSE = f"public {_LICENSE}"
_GPL = f"(?:gnu )?general {_PUBLIC_LICENSE}"
_LGPL = f"(?:gnu )?(?:lesser|library) general {_PUBLIC_LICENSE}"
_AGPL = f"(?:gnu )?affero general {_PUBLIC_LICENSE}"
_BY_FSF = "as published by the free software foundation (?:either )?version"
_CC = "creative commons attribution"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:s|atives|ative works)"

# Excerpts from the body of a license.
_LICENSE_TEXTS = [
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit",
        "portions",
        "shall be included in all copies or substantial portions of the software",
    ),
    (
        "boost",
        "hereby",
        "permission is hereby granted free of charge to any person or organization",
    ),
    (
        "ofl",
        "font",
        "permission is hereby granted free of charge(?: \\S+){6} of the font software",
    ),
    (
        "unicode",
        "unicode",
        "permission is hereby granted free of charge(?: \\S+){6} of the unicode",
    ),
    ("ncsa", "deal", "to deal with the software without restriction"),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    ("bsd", "redistribution", "redistribution and use in source and binary forms"),
    (
        "bsd",
        "redistributions",
        "redistributions of source code must retain the above copyright",
    ),
    (
        "bsd",
        "redistributions",
        "redistributions in binary form must reproduce the above copyright",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "be used to endorse or promote products derived from this software",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this",
    ),
    (
        "bsd-3-clause-clear",
        "patent",
        "no express or implied licenses to any party\\S?(?: ?s) patent",
    ),
    (
        "isc",
        "distribute",
        "distribute this software for any purpose with or without fee",
    ),
    (
        "postgresql",
        "fee",
        "for any purpose without fee and without a written agreement",
    ),
    (
        "hpnd",
        "fee",
        "and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    ("zlib", "plainly", "altered source versions must be plainly marked as such"),
    (
        "apache-2.0",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    (
        "apache-2.0",
        "compliance",
        "you may not use this file except in compliance with the license",
    ),
    (
        "apache-1.1",
        "apache",
        "includes software developed by the apache software foundation",
    ),
    (
        "gpl-2.0",
        "licenses",
        "the licenses for most software are designed to take away your freedom",
    ),
    (
        "gpl-3.0",
        "copyleft",
        f"the gnu general {_PUBLIC_LICENSE} is a free copyleft license",
    ),
    ("agpl-3.0", "affero", f"the {_AGPL} is a free copyleft license"),
    ("agpl-3.0", "interaction", f"remote network interaction use with the {_GPL}"),
    ("lgpl-2.1", "lesser", "this is the first released version of the lesser gpl"),
    (
        "lgpl-3.0",
        "lesser",
        f"this version of the gnu lesser general {_PUBLIC_LICENSE} incorporates the terms",
    ),
    (
        "gfdl",
        "textbook",
        "the purpose of this license is to make a manual textbook or other",
    ),
    (
        "mpl-2.0",
        "incompatible",
        "this source code form is \\S?incompatible with secondary licenses\\S?",
    ),
    (
        "epl",
        "eclipse",
        f"program is provided under the terms of this eclipse {_PUBLIC_LICENSE}",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    ("cc0", "affirmer", "affirmer hereby overtly fully permanently irrevocably"),
    ("json", "evil", "the software shall be used for good not evil"),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("openssl", "openssl", "includes software developed by the openssl project"),
    ("artistic", "semblance", "maintains some semblance of artistic control"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    ("ms-pl", "governs", "this license governs use of the accompanying software"),
]

# Standard license notices and URLs.
_LICENSE_NOTICES = [
    ("agpl-3.0", "affero", f"{_AGPL} {_BY_FSF} 3"),
    ("lgpl-3.0", "foundation", f"{_LGPL} {_BY_FSF} 3"),
    ("lgpl-2.1", "foundation", f"{_LGPL} {_BY_FSF} 2 1"),
    ("lgpl-2.0", "foundation", f"{_LGPL} {_BY_FSF} 2"),
    ("gpl-3.0", "foundation", f"{_GPL} {_BY_FSF} 3"),
    ("gpl-2.0", "foundation", f"{_GPL} {_BY_FSF} 2"),
    ("gpl-1.0", "foundation", f"{_GPL} {_BY_FSF} 1"),
    ("gfdl", "invariant", "with no invariant sections no front cover texts"),
    (
        "apache-2.0",
        "apache",
        f"licensed under the apache license {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("apache-2.0", "asf", "licensed to the apache software foundation asf"),
    (
        "mit",
        "mit",
        f"(?:released|licen[sc]ed|distributed|available) under (?:the |an )?mit(?: {_LICENSE})?",
    ),
    ("mit", "mit", f"governed by (?:an?|the) mit(?: style)? {_LICENSE}"),
    ("bsd", "bsd", f"governed by (?:a|the) bsd(?: style)? {_LICENSE}"),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "cc0",
        "waived",
        "ha(?:s|ve) waived all copyright and related or neighbou?ring rights",
    ),
    (
        "public-domain",
        "domain",
        "(?:dedicated|released|placed) (?:in|into|to) the public domain",
    ),
    (
        "public-domain",
        "government",
        "is a work of the (?:u s|united states) government",
    ),
    ("gutenberg", "ebook", "this ebook is for the use of anyone anywhere"),
    ("ogl", "sector", "contains public sector information licensed under"),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("mit", "opensource", "opensource org licenses? mit"),
    ("bsd-2-clause", "opensource", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource", "opensource org licenses? bsd 3 clause"),
    ("isc", "opensource", "opensource org licenses? isc"),
    ("gpl", "gnu", "gnu org (?:licenses|copyleft) gpl"),
    ("lgpl", "gnu", "gnu org (?:licenses|copyleft) (?:lgpl|lesser)"),
    ("agpl", "gnu", "gnu org licenses agpl"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("boost", "boost", "boost org license 1 0"),
    ("ofl", "sil", "scripts sil org ofl"),
    ("unlicense", "unlicense", "unlicense org"),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl", "opendatacommons", "opendatacommons org licenses pddl"),
    ("cc-by-nc-nd", "creativecommons", "creativecommons org licenses by nc nd"),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa"),
    ("cc-by", "creativecommons", "creativecommons org licenses by"),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
]

# Full license names.
_LICENSE_NAMES = [
    ("agpl-3.0", "affero", f"{_AGPL} {_VERSION_PREFIX}3(?: 0)?"),
    ("agpl", "affero", f"{_AGPL}|affero gpl"),
    ("lgpl-3.0", _ANY_LICENSE, f"{_LGPL} {_VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-2.1", _ANY_LICENSE, f"{_LGPL} {_VERSION_PREFIX}2 1"),
    ("lgpl-2.0", _ANY_LICENSE, f"{_LGPL} {_VERSION_PREFIX}2(?: 0)?"),
    ("lgpl", _ANY_LICENSE, _LGPL),
    (
        "gpl-3.0",
        _ANY_LICENSE,
        f"{_GPL} {_VERSION_PREFIX}3(?: 0)?|version 3 of the {_GPL}",
    ),
    (
        "gpl-2.0",
        _ANY_LICENSE,
        f"{_GPL} {_VERSION_PREFIX}2(?: 0)?|version 2 of the {_GPL}",
    ),
    ("gpl", _ANY_LICENSE, _GPL),
    (
        "gfdl-1.3",
        "documentation",
        f"(?:gnu )?free documentation {_LICENSE} {_VERSION_PREFIX}1 3",
    ),
    (
        "gfdl-1.2",
        "documentation",
        f"(?:gnu )?free documentation {_LICENSE} {_VERSION_PREFIX}1 2",
    ),
    ("gfdl", "documentation", f"(?:gnu )?free documentation {_LICENSE}"),
    (
        "apache-2.0",
        "apache",
        f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    ("apache", "apache", f"apache (?:software )?{_LICENSE}"),
    ("mit-0", "mit", "mit no attribution"),
    ("mit", "mit expat", f"(?:mit|expat) {_LICENSE}d?"),
    ("x11", "x11", f"(?:mit )?x11 {_LICENSE}"),
    (
        "bsd-2-clause",
        "bsd freebsd",
        f"(?:simplified bsd|(?:2|two) clause bsd|freebsd) {_LICENSE}",
    ),
    (
        "bsd-3-clause",
        "bsd",
        f"(?:new|modified|revised|(?:3|three) clause) bsd {_LICENSE}",
    ),
    ("bsd-4-clause", "bsd", f"(?:original|old|(?:4|four) clause) bsd {_LICENSE}"),
    ("0bsd", "bsd", f"(?:zero clause bsd|bsd zero clause)(?: {_LICENSE})?"),
    ("bsd", "bsd", f"bsd (?:style )?{_LICENSE}d?"),
    ("isc", "isc", f"isc {_LICENSE}"),
    ("mpl-2.0", "mozilla", f"mozilla {_PUBLIC_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("mpl-1.1", "mozilla", f"mozilla {_PUBLIC_LICENSE} {_VERSION_PREFIX}1 1"),
    ("mpl", "mozilla", f"mozilla {_PUBLIC_LICENSE}"),
    ("npl", "netscape", f"netscape {_PUBLIC_LICENSE}"),
    ("epl-2.0", "eclipse", f"eclipse {_PUBLIC_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("epl-1.0", "eclipse", f"eclipse {_PUBLIC_LICENSE} {_VERSION_PREFIX}1(?: 0)?"),
    ("epl", "eclipse", f"eclipse {_PUBLIC_LICENSE}"),
    ("edl", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("cpl", _ANY_LICENSE, f"common {_PUBLIC_LICENSE}"),
    ("cpal", "attribution", f"common public attribution {_LICENSE}"),
    ("cddl", _ANY_LICENSE, f"common development and distribution {_LICENSE}"),
    ("ipl", "ibm", f"ibm {_PUBLIC_LICENSE}"),
    ("eupl", _ANY_LICENSE, f"european union {_PUBLIC_LICENSE}"),
    (
        "cecill",
        "cecill",
        f"cecill(?: [bc])? (?:free software )?{_LICENSE}|licence cecill",
    ),
    ("artistic-2.0", "artistic", f"artistic {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("artistic", "artistic", f"artistic {_LICENSE}"),
    ("artistic", "perl", "under the same terms as perl(?: 5)? itself"),
    ("boost", "boost", f"boost software {_LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ("psf", "python psf", f"(?:python software foundation|psf) {_LICENSE}"),
    ("php", "php", f"php {_LICENSE}"),
    ("ruby", "ruby", f"ruby(?: s)? {_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("openssl", "openssl ssleay", f"(?:openssl|ssleay) {_LICENSE}"),
    ("openldap", "openldap", f"openldap {_PUBLIC_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa open source {_LICENSE}"),
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("osl", _ANY_LICENSE, f"open software {_LICENSE}"),
    ("ecl", "educational", f"educational community {_LICENSE}"),
    ("upl", "permissive", f"universal permissive {_LICENSE}"),
    ("mulan", "mulan", f"mulan (?:permissive software {_LICENSE}|psl)"),
    ("blue-oak", "oak", f"blue oak model {_LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft {_PUBLIC_LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE}"),
    ("apsl", "apple", f"apple public source {_LICENSE}"),
    ("zpl", "zope", f"zope {_PUBLIC_LICENSE}"),
    ("qpl", _ANY_LICENSE, f"q {_PUBLIC_LICENSE}"),
    ("lppl", "latex", f"latex project {_PUBLIC_LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE}"),
    ("vim", "vim", f"vim {_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software (?:notice and |and document )?|document ){_LICENSE}",
    ),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}"),
    ("ofl", "font", f"(?:sil )?open font {_LICENSE}"),
    ("ufl", "ubuntu", f"ubuntu font {_LICENSE}"),
    ("nasa", "nasa", "nasa open source agreement"),
    ("sspl", _ANY_LICENSE, f"server side {_PUBLIC_LICENSE}"),
    ("busl", _ANY_LICENSE, f"business source {_LICENSE}"),
    ("fsl", _ANY_LICENSE, f"functional source {_LICENSE}"),
    ("elastic", "elastic", f"elastic {_LICENSE}"),
    ("commons-clause", "commons", "commons clause"),
    (
        "polyform",
        "polyform",
        "polyform (?:noncommercial|shield|strict|perimeter|small business)",
    ),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("openrail", "openrail rail", "(?:creativeml |bigscience |bigcode )?open ?rail m"),
    ("odbl", "database", f"open database {_LICENSE}"),
    ("odc-by", "commons", f"open data commons attribution {_LICENSE}"),
    ("pddl", "dedication", f"public domain dedication (?:and )?{_LICENSE}"),
    ("cdla", "agreement", f"community data {_LICENSE} agreement"),
    ("ogl", "government", f"open government {_LICENSE}"),
    ("etalab", "ouverte", "licence ouverte"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("opl", "publication", f"open publication {_LICENSE}"),
    ("free-art", _ANY_LICENSE, f"free art {_LICENSE}|licence art libre"),
    ("gutenberg", "gutenberg", f"project gutenberg(?: tm)? {_LICENSE}"),
    ("cc-by-nc-nd", "commons", f"{_CC} {_NC} {_ND}"),
    ("cc-by-nc-sa", "commons", f"{_CC} {_NC} {_SA}"),
    ("cc-by-nc", "commons", f"{_CC} {_NC}"),
    ("cc-by-nd", "commons", f"{_CC} {_ND}"),
    ("cc-by-sa", "commons", f"{_CC} {_SA}"),
    ("cc-by", "commons", _CC),
    (
        "cc-by",
        "commons",
        "creative commons (?:namensnennung|paternité|atribución|reconocimiento)",
    ),
    ("cc0", "commons", "creative commons (?:zero|cc0)"),
    ("gpl", "générale", "licence publique générale(?: gnu)?"),
    ("gpl", "licencia", "licencia pública general(?: de gnu)?"),
]

# SPDX-style short identifiers, as used in package metadata.
_SPDX_IDENTIFIERS = [
    ("mit", "spdx", "spdx license identifier mit"),
    ("isc", "spdx", "spdx license identifier isc"),
    ("zlib", "spdx", "spdx license identifier zlib"),
    ("mit", "mit", f"{_LICENSE} mit"),
    ("agpl-3.0", "agpl agplv3 agpl3", "agpl ?v?3(?: 0)?(?: only| or later)?"),
    ("lgpl-3.0", "lgpl lgplv3 lgpl3", "lgpl ?v?3(?: 0)?(?: only| or later)?"),
    ("lgpl-2.1", "lgpl lgplv2 lgpl2", "lgpl ?v?2 1(?: only| or later)?"),
    ("gpl-3.0", "gpl gplv3 gpl3", "(?:gnu )?gpl ?v?3(?: 0)?(?: only| or later)?"),
    ("gpl-2.0", "gpl gplv2 gpl2", "(?:gnu )?gpl ?v?2(?: 0)?(?: only| or later)?"),
    ("gpl", "gpl", f"gnu gpl|gpl {_LICENSE}d?"),
    ("lgpl", "lgpl", "lgpl"),
    ("gfdl", "gfdl fdl", "gfdl|gnu fdl"),
    ("apache-2.0", "apache asl", "(?:apache|asl) v?2 0"),
    ("bsd-2-clause", "bsd", "bsd 2 clause"),
    ("bsd-3-clause", "bsd", "bsd 3 clause"),
    ("bsd-4-clause", "bsd", "bsd 4 clause"),
    ("0bsd", "0bsd", "0bsd"),
    ("mpl-2.0", "mpl mplv2", "mpl v?2(?: 0)?|mplv2"),
    ("mpl-1.1", "mpl", "mpl v?1 1"),
    ("epl-2.0", "epl", "epl v?2 0"),
    ("epl-1.0", "epl", "epl v?1 0"),
    ("cddl", "cddl", "cddl(?: 1 [01])?"),
    ("eupl", "eupl", "eupl(?: v?1 [012])?"),
    ("boost", "bsl", "bsl 1 0"),
    ("busl", "busl bsl", "bu?sl 1 1"),
    ("sspl", "sspl", "sspl(?: v?1(?: 0)?)?"),
    ("ofl", "ofl", "ofl 1 [01]"),
    ("odbl", "odbl", "odbl(?: v?1 0)?"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("unlicense", "unlicense", "unlicense"),
    ("cc-by-nc-nd", "cc", "cc by nc nd"),
    ("cc-by-nc-sa", "cc", "cc by nc sa"),
    ("cc-by-nc", "cc", "cc by nc"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by", "cc", "cc by"),
    ("cc0", "cc0", "cc0(?: 1 0)?"),
]

# Rights statements that do not name a specific license.
_RIGHTS_STATEMENTS = [
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "réservés", "tous droits réservés"),
    (
        "all-rights-reserved",
        "reservados",
        "todos (?:los derechos|os direitos) reservados",
    ),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    (
        "proprietary",
        "prohibited",
        "unauthori[sz]ed (?:copying|reproduction)(?: \\S+){1,10} prohibited",
    ),
    ("proprietary", "reproduced", "no part of this \\S+ may be reproduced"),
    ("proprietary", "agreement", f"end user {_LICENSE} agreement"),
    ("non-commercial", "commercial noncommercial", f"for {_NC} (?:use|purposes) only"),
    ("research-only", "research", "for (?:academic )?research (?:use|purposes) only"),
    (
        "no-ai-training",
        "train training",
        "not be used (?:to train|for training) (?:ai|machine learning)",
    ),
    ("creative-commons", "commons", f"creative commons {_LICENSE}"),
    ("creative-commons", "reserved", "some rights reserved"),
    ("public-domain", "domain", "(?:is|are) in the public domain"),
    ("crown-copyright", "crown", "crown copyright"),
    ("copyright", "copyright ©", "(?:copyright(?: c| ©)?|©) (?:19|20)\\d\\d"),
]

# Ordered by priority, highest first.
RULES = tuple(
    Rule(label, tuple(keywords.split()), pattern, confidence)
    for signatures, confidence in [
        (_LICENSE_TEXTS, 1.0),
        (_LICENSE_NOTICES, 0.95),
        (_LICENSE_NAMES, 0.85),
        (_SPDX_IDENTIFIERS, 0.7),
        (_RIGHTS_STATEMENTS, 0.5),
    ]
    for label, keywords, pattern in signatures
)
