"""What licenses are called and what their texts say, as expressions over words.

Texts are compared as lower-case words joined by blanks, so "GPL-3.0" is "gpl 3 0".
Each rule states the words of which a text must hold one before its expression is tried.
"""

from __future__ import annotations

# Ordinary words count as keywords only in texts that speak of a license.
ORDINARY = frozenset(
    "apple beer business common database distribution documentation general latex lesser library mit open"
    " python side union universal zero".split()
)
LICENSE_WORDS = frozenset("license licence licenses licences licensed licenced".split())

# "GPL" alone is also a fuel in French, so it needs a version or a word about licenses.
_GPL = r"(?:gnu )?general public licen[sc]e(?: gpl)?|gnu gpl|(?:licen[sc]e|licencia) gpl|gpl licen[sc]ed?|(?<=under )gpl|(?<=under the )gpl"

# Family: keywords, full name, and short names that only count with a version.  A name
# without a version gets the family as its label.
FAMILIES = {
    "afl": ("academic afl", r"academic free licen[sc]e", "afl", "1.1 1.2 2.0 2.1 3.0"),
    "agpl": ("affero agpl agplv3 agpl3", r"(?:gnu )?affero (?:general public licen[sc]e(?: agpl)?|gpl)|(?:gnu )?agpl", "", "1.0 3.0"),
    "apache": ("apache", r"apache (?:software )?licen[sc]e", "apache", "1.0 1.1 2.0"),
    "apsl": ("apple apsl", r"apple public source licen[sc]e", "apsl", "1.0 1.1 1.2 2.0"),
    "artistic": ("artistic", r"(?:perl )?artistic licen[sc]e", "artistic", "1.0 2.0"),
    "cddl": ("cddl distribution", r"common development and distribution licen[sc]e(?: cddl)?|cddl", "", "1.0 1.1"),
    "cecill": ("cecill", r"(?:licence |license )?cecill(?: licen[sc]e)?", "", "1.0 1.1 2.0 2.1"),
    "cpl": ("common cpl", r"common public licen[sc]e", "cpl", "1.0"),
    "epl": ("eclipse epl", r"eclipse public licen[sc]e(?: epl)?", "epl", "1.0 2.0"),
    "eupl": ("union eupl", r"european union public licen[sc]e(?: eupl)?|eupl", "", "1.0 1.1 1.2"),
    "gfdl": ("documentation gfdl fdl", r"gnu free documentation licen[sc]e(?: gfdl)?|gfdl|gnu fdl", "", "1.1 1.2 1.3"),
    "gpl": ("general gpl gplv1 gplv2 gplv3 gpl2 gpl3", _GPL, "gpl", "1.0 2.0 3.0"),
    "lgpl": (
        "lesser library lgpl lgplv2 lgplv3 lgpl2 lgpl3",
        r"(?:gnu )?(?:lesser|library) (?:general public licen[sc]e(?: lgpl)?|gpl)|(?:gnu )?lgpl", "", "2.0 2.1 3.0",
    ),
    "lppl": ("latex lppl", r"latex project public licen[sc]e", "lppl", "1.0 1.1 1.2 1.3a 1.3c"),
    "mpl": ("mozilla mpl mplv2", r"mozilla public licen[sc]e(?: mpl)?", "mpl", "1.0 1.1 2.0"),
    "odbl": ("odbl database", r"open (?:data commons open )?database licen[sc]e(?: odbl)?|odbl", "", "1.0"),
    "ofl": ("sil ofl", r"sil open font licen[sc]e(?: ofl)?|sil ofl", "ofl", "1.0 1.1"),
    "osl": ("open osl", r"open software licen[sc]e", "osl", "1.0 1.1 2.0 2.1 3.0"),
    "php": ("php", r"php licen[sc]e", "", "3.0 3.01"),
    "psf": ("python psf", r"python software foundation licen[sc]e|psf licen[sc]e", "psf", "2.0"),
    "upl": ("universal upl", r"universal permissive licen[sc]e", "upl", "1.0"),
    "zpl": ("zope zpl", r"zope public licen[sc]e", "zpl", "1.1 2.0 2.1"),
}

# Licenses known by one name: label, keywords and name.
NAMES = (
    ("0bsd", "0bsd zero", r"0bsd|(?:bsd zero clause|zero clause bsd)(?: licen[sc]e)?"),
    ("beerware", "beerware beer", r"beer ?ware licen[sc]e"),
    ("blueoak-1.0.0", "oak blueoak", r"blue ?oak model licen[sc]e(?: 1 0 0)?"),
    ("bsd", "bsd", r"bsd(?: style)? licen[sc]es?"),
    ("bsd-2-clause", "bsd freebsd", r"(?:simplified bsd|freebsd|bsd 2 clause|(?:2|two) clause bsd)(?: licen[sc]e)|bsd 2 clause|(?:2|two) clause bsd|simplified bsd"),
    ("bsd-3-clause", "bsd", r"(?:new bsd|modified bsd|revised bsd|bsd 3 clause|(?:3|three) clause bsd)(?: licen[sc]e)?"),
    ("bsd-4-clause", "bsd", r"original bsd licen[sc]e|(?:bsd 4 clause|(?:4|four) clause bsd)(?: licen[sc]e)?"),
    ("bsl-1.0", "boost", r"boost software licen[sc]e(?:(?: version| ?v)? ?1(?: 0)?)?"),
    ("busl-1.1", "business busl", r"business source licen[sc]e(?:(?: version| ?v)? ?1 1)?|busl 1 1"),
    ("cc", "creative", r"creative commons licen[sc]es?"),
    ("cc0-1.0", "cc0 creative", r"(?:(?:creative commons )?cc0|cc zero|creative commons zero)(?: 1 0)?(?: universal)?(?: public domain dedication)?"),
    ("elastic-2.0", "elastic", r"elastic licen[sc]e(?: version| ?v)? ?2(?: 0)?"),
    ("isc", "isc", r"isc licen[sc]e"),
    ("json", "json", r"json licen[sc]e"),
    ("mit", "mit expat", r"(?:mit(?: expat| x11)?|expat) licen[sc]ed?"),
    ("mit-0", "mit", r"mit no attribution(?: licen[sc]e)?|mit 0 licen[sc]e"),
    ("ms-pl", "microsoft ms", r"microsoft public licen[sc]e(?: ms pl)?|ms pl"),
    ("ms-rl", "microsoft ms", r"microsoft reciprocal licen[sc]e(?: ms rl)?|ms rl"),
    ("mulanpsl-2.0", "mulan mulanpsl", r"mulan ?psl ?v?2(?: 0)?|mulan permissive software licen[sc]e(?: version| ?v)? ?2"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa(?: open source)? licen[sc]e"),
    ("odc-by-1.0", "odc commons", r"open data commons attribution licen[sc]e(?:(?: version| ?v)? ?1 0)?|odc by(?: 1 0)?"),
    ("openssl", "openssl", r"openssl licen[sc]e"),
    ("pddl-1.0", "pddl commons", r"open data commons public domain dedication(?: and)? licen[sc]e|pddl 1 0"),
    ("postgresql", "postgresql", r"postgresql licen[sc]e"),
    ("sspl-1.0", "side sspl", r"server side public licen[sc]e(?:(?: version| ?v)? ?1(?: 0)?)?|sspl(?: 1 0| ?v1)?"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("vim", "vim", r"vim licen[sc]e"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[sc]e"),
)

# Creative Commons terms: the name of each, also as in French, German and Spanish notices.
_BY = r"(?:attribution|namensnennung|reconocimiento|atribución)"
_NC = r"(?:non ?commercial|pas d utilisation commerciale|nicht ?kommerziell|no ?comercial)"
_ND = r"(?:no ?deriv(?:ative)?s?(?: works)?|pas de modification|keine bearbeitungen?|sin ?(?:obra ?)?derivadas?)"
_SA = r"(?:share ?alike|partage dans les mêmes conditions|weitergabe unter gleichen bedingungen|compartir ?igual)"
COMMONS = {
    "by": _BY,
    "by nc": f"{_BY} {_NC}",
    "by nc nd": f"{_BY} {_NC} {_ND}",
    "by nc sa": f"{_BY} {_NC} {_SA}",
    "by nd": f"{_BY} {_ND}",
    "by sa": f"{_BY} {_SA}",
}
COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

# Identifiers that may follow "SPDX-License-Identifier:"; their label is the same in lower case.
SPDX_IDS = """
0BSD AFL-1.1 AFL-1.2 AFL-2.0 AFL-2.1 AFL-3.0 AGPL-1.0 AGPL-3.0 Apache-1.0 Apache-1.1 Apache-2.0 APSL-1.0 APSL-1.1
APSL-1.2 APSL-2.0 Artistic-1.0 Artistic-1.0-Perl Artistic-2.0 Beerware BlueOak-1.0.0 BSD-1-Clause BSD-2-Clause
BSD-2-Clause-Patent BSD-3-Clause BSD-3-Clause-Clear BSD-3-Clause-LBNL BSD-4-Clause BSD-4-Clause-UC BSD-Source-Code
BSL-1.0 BUSL-1.1 bzip2-1.0.6 CAL-1.0 CC0-1.0 CC-BY-1.0 CC-BY-2.0 CC-BY-2.5 CC-BY-3.0 CC-BY-4.0 CC-BY-NC-1.0
CC-BY-NC-2.0 CC-BY-NC-2.5 CC-BY-NC-3.0 CC-BY-NC-4.0 CC-BY-NC-ND-1.0 CC-BY-NC-ND-2.0 CC-BY-NC-ND-2.5 CC-BY-NC-ND-3.0
CC-BY-NC-ND-4.0 CC-BY-NC-SA-1.0 CC-BY-NC-SA-2.0 CC-BY-NC-SA-2.5 CC-BY-NC-SA-3.0 CC-BY-NC-SA-4.0 CC-BY-ND-1.0
CC-BY-ND-2.0 CC-BY-ND-2.5 CC-BY-ND-3.0 CC-BY-ND-4.0 CC-BY-SA-1.0 CC-BY-SA-2.0 CC-BY-SA-2.5 CC-BY-SA-3.0 CC-BY-SA-4.0
CDDL-1.0 CDDL-1.1 CDLA-Permissive-1.0 CDLA-Permissive-2.0 CDLA-Sharing-1.0 CECILL-1.0 CECILL-1.1 CECILL-2.0 CECILL-2.1
CECILL-B CECILL-C CERN-OHL-P-2.0 CERN-OHL-S-2.0 CERN-OHL-W-2.0 CPAL-1.0 CPL-1.0 curl ECL-2.0 EFL-2.0 Elastic-2.0
EPL-1.0 EPL-2.0 EUPL-1.0 EUPL-1.1 EUPL-1.2 FSFAP FTL GFDL-1.1 GFDL-1.2 GFDL-1.3 GPL-1.0 GPL-2.0 GPL-3.0 HPND ICU IJG
ImageMagick IPL-1.0 ISC JSON LGPL-2.0 LGPL-2.1 LGPL-3.0 Libpng libtiff LPL-1.02 LPPL-1.3a LPPL-1.3c MirOS MIT MIT-0
MIT-CMU MPL-1.0 MPL-1.1 MPL-2.0 MPL-2.0-no-copyleft-exception MS-PL MS-RL MulanPSL-1.0 MulanPSL-2.0 NCSA NTP OCLC-2.0
ODbL-1.0 ODC-By-1.0 OFL-1.0 OFL-1.1 OGL-UK-3.0 OLDAP-2.8 OpenSSL OSL-1.0 OSL-1.1 OSL-2.0 OSL-2.1 OSL-3.0 PDDL-1.0
PHP-3.0 PHP-3.01 PostgreSQL PSF-2.0 Python-2.0 QPL-1.0 Ruby SGI-B-2.0 Sleepycat SSPL-1.0 TCL Unicode-3.0 Unicode-DFS-2016
Unlicense UPL-1.0 Vim W3C WTFPL X11 XFree86-1.1 Zend-2.0 Zlib ZPL-1.1 ZPL-2.0 ZPL-2.1
""".split()

_FSF = r"as published by the free software foundation (?:either )?"
_LATER = r"(?: of the licen[sc]e)?(?: or at your option any later version)?"
_COPY = r"permission is hereby granted free of charge to any person"

# Sentences and addresses that stand in the text or header of one license: label, keywords
# and expression.
SENTENCES = (
    ("agpl-3.0", "affero", rf"gnu affero general public licen[sc]e {_FSF}version 3{_LATER}"),
    ("agpl-3.0", "agpl", r"gnu org licenses agpl(?: 3 0)?(?: html| txt)?"),
    ("apache-2.0", "apache", r"apache org licenses license 2 0(?: txt| html)?"),
    ("apache-2.0", "perpetual", r"each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license to reproduce"),
    ("artistic-2.0", "package", r"this license establishes the terms under which a given free software package may be copied modified distributed and or redistributed"),
    ("beerware", "beer", r"you can buy me a beer in return"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "endorse", r"neither the names? of (?:[^ ]+ ){1,15}(?:nor the names of (?:its|their|any) contributors )?may be used to endorse or promote products derived from this software"),
    ("bsd-4-clause", "advertising", r"all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("bsl-1.0", "organization", rf"{_COPY} or organization obtaining a copy of the software and accompanying documentation"),
    ("bsl-1.0", "boost", r"boost org license 1 0(?: txt)?"),
    ("cc0-1.0", "neighboring", r"waived all copyright and related or neighboring rights"),
    ("cc0-1.0", "creativecommons", r"creativecommons org publicdomain zero 1 0"),
    ("cddl-1.0", "cddl", r"opensource org licenses cddl 1 0"),
    ("epl-1.0", "eclipse", r"eclipse org legal epl v10(?: html)?"),
    ("epl-2.0", "eclipse", r"eclipse org legal epl (?:2 0|v20)(?: html)?"),
    ("gfdl", "documentation", r"permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation licen[sc]e"),
    ("gpl-2.0", "general", rf"gnu general public licen[sc]e {_FSF}version 2{_LATER}"),
    ("gpl-2.0", "gpl", r"gnu org licenses (?:old licenses )?gpl 2 0(?: html| txt)?"),
    ("gpl-3.0", "general", rf"gnu general public licen[sc]e {_FSF}version 3{_LATER}"),
    ("gpl-3.0", "gpl", r"gnu org licenses gpl 3 0(?: html| txt)?"),
    ("isc", "disclaims", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that"),
    ("0bsd", "disclaims", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted(?= the software)"),
    ("json", "evil", r"the software shall be used for good not evil"),
    ("lgpl-2.0", "library", rf"gnu library general public licen[sc]e {_FSF}version 2{_LATER}"),
    ("lgpl-2.1", "lesser", rf"gnu lesser general public licen[sc]e {_FSF}version 2 1{_LATER}"),
    ("lgpl-2.1", "lgpl", r"gnu org licenses (?:old licenses )?lgpl 2 1(?: html| txt)?"),
    ("lgpl-3.0", "lesser", rf"gnu lesser general public licen[sc]e {_FSF}version 3{_LATER}"),
    ("lgpl-3.0", "lgpl", r"gnu org licenses lgpl 3 0(?: html| txt)?"),
    ("mit", "sublicense", rf"{_COPY} obtaining a copy of this software and associated documentation files"),
    ("mit", "mit", r"opensource org licenses? mit(?: license)?(?: php| html)?"),
    ("mpl-1.1", "mozilla", r"the contents of this file are subject to the mozilla public license version 1 1"),
    ("mpl-2.0", "mozilla", r"this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("mpl-2.0", "mozilla", r"mozilla org mpl 2 0"),
    ("ofl-1.1", "sil", r"this font software is licensed under the sil open font license version 1 1"),
    ("ofl", "ofl", r"(?:scripts sil org|openfontlicense org)(?: ofl)?"),
    ("postgresql", "written", r"permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("unlicense", "unlicense", r"unlicense org"),
    ("wtfpl", "fuck", r"(?:you just )?do what the fuck you want to(?: public license)?"),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented"),
)


def _versioned(name: str, short: str, version: str) -> str:
    major, _, minor = version.partition(".")
    number = f"{major}(?: 0)?" if minor == "0" else f"{major} {minor}"
    forms = [rf"(?:{name})(?: version| ?v)? ?{number}", rf"version {number} of the (?:{name})"]
    if short:
        forms += [f"{short}(?: licen[sc]e)?(?: version| ?v) ?{number}", rf"{short} {major} {minor}(?! \d)"]
    return "|".join(forms)


def license_names() -> list[tuple[str, str, str]]:
    """Label, keywords and expression of every name of a license."""
    rules = list(NAMES)
    for family, (keys, name, short, versions) in FAMILIES.items():
        rules.append((family, keys, name))
        rules += [(f"{family}-{v}", keys, _versioned(name, short, v)) for v in versions.split()]
    for terms, name in COMMONS.items():
        label, called = f"cc-{terms.replace(' ', '-')}", f"(?:cc {terms}|creative commons {name})(?: licen[sc]e)?"
        rules.append((label, "cc creative", called))
        for v in COMMONS_VERSIONS:
            number = v.replace(".", " ")
            tail = "(?: international| unported| generic)?(?: public)?(?: licen[sc]e)?"
            rules.append((f"{label}-{v}", "cc creative", f"{called} {number}{tail}"))
    return rules


def license_marks() -> list[tuple[str, str, str]]:
    """Label, keywords and expression of what tells a license without a reference to it:
    identifiers, also those joined by "or" and "and", addresses and sentences."""
    rules = list(SENTENCES)
    for spdx_id in SPDX_IDS:
        words = spdx_id.lower().replace("-", " ").replace(".", " ")
        place = "(?:spdx license identifier |(?<= or )|(?<= and ))"
        rules.append((spdx_id.lower(), "spdx", f"{place}{words}(?: only| or later)?"))
    for terms in COMMONS:
        for v in COMMONS_VERSIONS:
            address = f"creativecommons org licenses {terms} {v.replace('.', ' ')}"
            rules.append((f"cc-{terms.replace(' ', '-')}-{v}", "creativecommons", address))
    return rules
