"""Rules for detecting license statements.

Each pattern is a regular expression over normalized text: lowercase words without punctuation, separated by single
spaces. For example, "GPL-2.0" becomes ``gpl 2 0``. Patterns match whole words only, and every match contains the
rule's keyword as a word. Labels follow SPDX identifiers where available.
"""

from __future__ import annotations

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A detection rule. Rules without a ``label`` only suppress others; ``base`` rules report even if suppressed."""

    label: str | None
    keyword: str
    pattern: str
    priority: int
    confidence: float
    base: bool = False


_LICENSE = "licen[cs]e"
_VERSION_PREFIX = "(?:version |ver |v ?)?"
_LICENSE_VERSION_PREFIX = f"{_LICENSE} {_VERSION_PREFIX}"
_OR_LATER = "or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?"
_BY_FSF = "as published by the free software foundation (?:either )?"
_GPL = f"(?:gnu )?general public {_LICENSE}"
_LGPL = f"(?:gnu )?lesser general public {_LICENSE}"
_AGPL = f"(?:gnu )?affero general public {_LICENSE}"
_GFDL = f"(?:gnu )?free documentation {_LICENSE}"
_CC_BY = "creative commons attribution"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:ative works|atives|s)"
_SPDX = "spdx license identifier"
_GRANT_VERB = "(?:licen[cs]ed|released|distributed|published|available|provided)"
_ANY_LICENSE_NAME = f"(?:{_AGPL}|{_LGPL}|{_GPL}|(?:gnu )?[al]?gpl|(?:apache|mit|bsd)(?: {_LICENSE})?|creative commons|cc by)"

# Negations and other known false positives.
_SUPPRESSION_RULES = [
    (
        None,
        "under",
        f"(?:not|never|no longer) {_GRANT_VERB} under (?:the terms of )?(?:the |an? |any )?{_ANY_LICENSE_NAME}",
    ),
    (None, "covered", f"not covered by (?:the |an? |any )?{_ANY_LICENSE_NAME}"),
    (
        None,
        "subject",
        f"not subject to (?:the terms of )?(?:the |an? )?{_ANY_LICENSE_NAME}",
    ),
    (None, "compatible", f"compatible with (?:the )?{_ANY_LICENSE_NAME}"),
    (None, "incompatible", f"incompatible with (?:the )?{_ANY_LICENSE_NAME}"),
    (None, "domain", "not (?:yet )?in the public domain"),
    (
        None,
        "gpl",
        "(?:voiture|moteur|carburant|station|auto|impianto)s? (?:au |a )?gpl",
    ),
    (
        None,
        "artistic",
        f"(?:takes?|took|taking|with some|a bit of|a little) artistic {_LICENSE}",
    ),
]

# SPDX tags and license URLs.
_SPDX_TAG_RULES = [
    ("mit", "spdx", f"{_SPDX} mit"),
    ("mit-0", "spdx", f"{_SPDX} mit 0"),
    ("apache-2.0", "spdx", f"{_SPDX} apache 2 0"),
    ("gpl-2.0", "spdx", f"{_SPDX} gpl 2 0(?: only)?"),
    ("gpl-2.0-or-later", "spdx", f"{_SPDX} gpl 2 0 or later"),
    ("gpl-3.0", "spdx", f"{_SPDX} gpl 3 0(?: only)?"),
    ("gpl-3.0-or-later", "spdx", f"{_SPDX} gpl 3 0 or later"),
    ("lgpl-2.1", "spdx", f"{_SPDX} lgpl 2 1(?: only)?"),
    ("lgpl-2.1-or-later", "spdx", f"{_SPDX} lgpl 2 1 or later"),
    ("lgpl-3.0", "spdx", f"{_SPDX} lgpl 3 0(?: only)?"),
    ("lgpl-3.0-or-later", "spdx", f"{_SPDX} lgpl 3 0 or later"),
    ("agpl-3.0", "spdx", f"{_SPDX} agpl 3 0(?: only)?"),
    ("agpl-3.0-or-later", "spdx", f"{_SPDX} agpl 3 0 or later"),
    ("bsd-2-clause", "spdx", f"{_SPDX} bsd 2 clause"),
    ("bsd-3-clause", "spdx", f"{_SPDX} bsd 3 clause"),
    ("mpl-2.0", "spdx", f"{_SPDX} mpl 2 0"),
    ("epl-2.0", "spdx", f"{_SPDX} epl 2 0"),
    ("isc", "spdx", f"{_SPDX} isc"),
    ("zlib", "spdx", f"{_SPDX} zlib"),
    ("bsl-1.0", "spdx", f"{_SPDX} bsl 1 0"),
    ("unlicense", "spdx", f"{_SPDX} unlicense"),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("mit", "opensource", "opensource org licenses? mit(?: license)?"),
    ("bsd-2-clause", "opensource", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource", "opensource org licenses? bsd 3 clause"),
    ("gpl-2.0", "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu", "gnu org licenses gpl 3 0"),
    ("lgpl-2.1", "gnu", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "gnu", "gnu org licenses lgpl 3 0"),
    ("agpl-3.0", "gnu", "gnu org licenses agpl(?: 3 0)?"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("unlicense", "unlicense", "unlicense org"),
    ("ofl-1.1", "sil", "scripts sil org ofl"),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("cc-by", "creativecommons", "creativecommons org licenses by"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc"),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa"),
    ("cc-by-nc-nd", "creativecommons", "creativecommons org licenses by nc nd"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
]

# Phrases from license texts and their standard notices.
_LICENSE_TEXT_RULES = [
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "bsl-1.0",
        "hereby",
        "permission is hereby granted free of charge to any person or organization obtaining",
    ),
    ("ofl-1.1", "font", "to any person obtaining a copy of the font software"),
    ("ncsa", "restriction", "to deal with the software without restriction"),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "isc",
        "hereby",
        "for any purpose with or without fee is hereby granted provided that the above copyright notice",
    ),
    (
        "0bsd",
        "hereby",
        "for any purpose with or without fee is hereby granted the software is provided as is",
    ),
    (
        "hpnd",
        "hereby",
        "and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "postgresql",
        "hereby",
        "without fee and without a written agreement is hereby granted",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "may (?:not )?be used to endorse or promote products derived from this software",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    ("beerware", "beer", "you can buy (?:me|us) a beer in return"),
    ("openssl", "openssl", "includes software developed by the openssl project"),
    (
        "apache-1.1",
        "apache",
        "this product includes software developed by the apache software foundation",
    ),
    (
        "apache-2.0",
        "apache",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    ("gpl-2.0", "foundation", f"{_GPL} {_BY_FSF}version 2"),
    (
        "gpl-2.0-or-later",
        "foundation",
        f"{_GPL} {_BY_FSF}version 2 (?:of the license )?{_OR_LATER}",
    ),
    ("gpl-3.0", "foundation", f"{_GPL} {_BY_FSF}version 3"),
    (
        "gpl-3.0-or-later",
        "foundation",
        f"{_GPL} {_BY_FSF}version 3 (?:of the license )?{_OR_LATER}",
    ),
    (
        "lgpl-2.0",
        "library",
        f"(?:gnu )?library general public {_LICENSE} {_BY_FSF}version 2",
    ),
    ("lgpl-2.1", "lesser", f"{_LGPL} {_BY_FSF}version 2(?: 1)?"),
    (
        "lgpl-2.1-or-later",
        "lesser",
        f"{_LGPL} {_BY_FSF}version 2(?: 1)? (?:of the license )?{_OR_LATER}",
    ),
    ("lgpl-3.0", "lesser", f"{_LGPL} {_BY_FSF}version 3"),
    (
        "lgpl-3.0-or-later",
        "lesser",
        f"{_LGPL} {_BY_FSF}version 3 (?:of the license )?{_OR_LATER}",
    ),
    ("agpl-3.0", "affero", f"{_AGPL} {_BY_FSF}version 3"),
    (
        "agpl-3.0-or-later",
        "affero",
        f"{_AGPL} {_BY_FSF}version 3 (?:of the license )?{_OR_LATER}",
    ),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    (
        "cc0-1.0",
        "waived",
        "waived all copyright and related (?:or|and) neighbou?ring rights",
    ),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "proprietary",
        "copying",
        "unauthori[sz]ed copying of this file via any medium is strictly prohibited",
    ),
    (
        "proprietary",
        "reproduced",
        "no part of this (?:book|publication|document|work|website) may be reproduced",
    ),
    (
        "proprietary",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
]

# The four phrases whose labels are reported even when the match is suppressed.
_BASE_RULES = [
    ("gpl", "gnu", "gnu general public license"),
    ("apache", "apache", "apache license"),
    ("cc-by", "cc", "cc by"),
    ("mit", "mit", "mit license"),
]

# Full license names, and abbreviations with a version or variant.
_LICENSE_NAME_RULES = [
    ("gpl", "general", _GPL),
    ("gpl-1.0", "general", f"{_GPL} {_VERSION_PREFIX}1(?: 0)?"),
    ("gpl-2.0", "general", f"{_GPL} {_VERSION_PREFIX}2(?: 0)?|version 2 of the {_GPL}"),
    ("gpl-2.0-or-later", "general", f"{_GPL} {_VERSION_PREFIX}2(?: 0)? {_OR_LATER}"),
    ("gpl-3.0", "general", f"{_GPL} {_VERSION_PREFIX}3(?: 0)?|version 3 of the {_GPL}"),
    ("gpl-3.0-or-later", "general", f"{_GPL} {_VERSION_PREFIX}3(?: 0)? {_OR_LATER}"),
    ("gpl-2.0", "gpl", f"(?:gnu )?gpl {_VERSION_PREFIX}2(?: 0)?"),
    ("gpl-2.0-or-later", "gpl", f"(?:gnu )?gpl {_VERSION_PREFIX}2(?: 0)? {_OR_LATER}"),
    ("gpl-3.0", "gpl", f"(?:gnu )?gpl {_VERSION_PREFIX}3(?: 0)?"),
    ("gpl-3.0-or-later", "gpl", f"(?:gnu )?gpl {_VERSION_PREFIX}3(?: 0)? {_OR_LATER}"),
    ("gpl-2.0", "gplv2", "(?:gnu )?gplv2"),
    ("gpl-2.0-or-later", "gplv2", f"(?:gnu )?gplv2 {_OR_LATER}"),
    ("gpl-3.0", "gplv3", "(?:gnu )?gplv3"),
    ("gpl-3.0-or-later", "gplv3", f"(?:gnu )?gplv3 {_OR_LATER}"),
    ("lgpl", "lesser", _LGPL),
    (
        "lgpl-2.0",
        "library",
        f"(?:gnu )?library general public {_LICENSE}(?: {_VERSION_PREFIX}2(?: 0)?(?: {_OR_LATER})?)?",
    ),
    ("lgpl-2.1", "lesser", f"{_LGPL} {_VERSION_PREFIX}2(?: [01])?"),
    (
        "lgpl-2.1-or-later",
        "lesser",
        f"{_LGPL} {_VERSION_PREFIX}2(?: [01])? {_OR_LATER}",
    ),
    ("lgpl-3.0", "lesser", f"{_LGPL} {_VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-3.0-or-later", "lesser", f"{_LGPL} {_VERSION_PREFIX}3(?: 0)? {_OR_LATER}"),
    ("lgpl-2.1", "lgpl", f"(?:gnu )?lgpl {_VERSION_PREFIX}2 1"),
    ("lgpl-3.0", "lgpl", f"(?:gnu )?lgpl {_VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-2.1", "lgplv2", "lgplv2 1"),
    ("lgpl-3.0", "lgplv3", "lgplv3"),
    ("agpl", "affero", f"{_AGPL}|(?:gnu )?affero gpl"),
    (
        "agpl-3.0",
        "affero",
        f"(?:{_AGPL}|(?:gnu )?affero gpl) {_VERSION_PREFIX}3(?: 0)?",
    ),
    (
        "agpl-3.0-or-later",
        "affero",
        f"(?:{_AGPL}|(?:gnu )?affero gpl) {_VERSION_PREFIX}3(?: 0)? {_OR_LATER}",
    ),
    ("agpl-3.0", "agpl", f"(?:gnu )?agpl {_VERSION_PREFIX}3(?: 0)?"),
    ("agpl-3.0", "agplv3", "agplv3"),
    ("gfdl", "documentation", _GFDL),
    ("gfdl-1.1", "documentation", f"{_GFDL} {_VERSION_PREFIX}1 1"),
    ("gfdl-1.2", "documentation", f"{_GFDL} {_VERSION_PREFIX}1 2"),
    ("gfdl-1.3", "documentation", f"{_GFDL} {_VERSION_PREFIX}1 3"),
    ("gpl", "publique", "licence publique générale (?:de )?gnu"),
    ("gpl", "licencia", "licencia pública general (?:de )?gnu"),
    ("gpl", "licença", "licença pública geral (?:da )?gnu"),
    ("gpl", "lizenz", "allgemeine öffentliche gnu lizenz"),
    ("classpath-exception-2.0", "classpath", "classpath exception"),
    ("gcc-exception-3.1", "gcc", "gcc runtime library exception"),
    ("llvm-exception", "llvm", "llvm exceptions?"),
    (
        "apache",
        "apache",
        f"apache (?:software |public )?{_LICENSE}|licen(?:ce|cia|za) apache|apache lizenz",
    ),
    ("apache-1.0", "apache", f"apache (?:software )?{_LICENSE_VERSION_PREFIX}1 0"),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE_VERSION_PREFIX}1 1"),
    (
        "apache-2.0",
        "apache",
        f"apache (?:software |public )?{_LICENSE_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "apache-2.0",
        "apache",
        f"apache {_VERSION_PREFIX}2(?: 0)? {_LICENSE}d?|(?:under|{_LICENSE}) apache {_VERSION_PREFIX}2 0",
    ),
    ("mit", "mit", f"mit (?:x11 |expat |style )?{_LICENSE}d?|licen(?:ce|cia|za) mit"),
    ("mit", "expat", f"expat {_LICENSE}"),
    ("mit-0", "mit", "mit no attribution"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("isc", "isc", f"isc {_LICENSE}d?"),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSE}d?"),
    ("0bsd", "bsd", f"(?:bsd zero clause|zero clause bsd)(?: {_LICENSE})?"),
    (
        "bsd-2-clause",
        "bsd",
        f"(?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd)(?: {_LICENSE})?",
    ),
    ("bsd-2-clause", "freebsd", f"freebsd {_LICENSE}"),
    (
        "bsd-3-clause",
        "bsd",
        f"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: {_LICENSE})?",
    ),
    ("bsd-3-clause", "bsd", f"(?:new|revised|modified) bsd {_LICENSE}"),
    ("bsd-3-clause-clear", "bsd", f"clear bsd {_LICENSE}|bsd 3 clause clear"),
    (
        "bsd-4-clause",
        "bsd",
        f"(?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd)(?: {_LICENSE})?",
    ),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("mpl-1.1", "mozilla", f"mozilla public {_LICENSE_VERSION_PREFIX}1 1"),
    ("mpl-2.0", "mozilla", f"mozilla public {_LICENSE_VERSION_PREFIX}2(?: 0)?"),
    ("mpl-2.0", "mpl", f"mpl {_VERSION_PREFIX}2 0"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("epl-1.0", "eclipse", f"eclipse public {_LICENSE_VERSION_PREFIX}1(?: 0)?"),
    ("epl-2.0", "eclipse", f"eclipse public {_LICENSE_VERSION_PREFIX}2(?: 0)?"),
    ("bsd-3-clause", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("eupl", "european", f"european union public {_LICENSE}"),
    ("eupl-1.1", "eupl", f"eupl {_VERSION_PREFIX}1 1"),
    ("eupl-1.2", "eupl", f"eupl {_VERSION_PREFIX}1 2"),
    ("cddl", "distribution", f"common development and distribution {_LICENSE}"),
    ("cpl-1.0", "common", f"common public {_LICENSE}"),
    ("cpal-1.0", "attribution", f"common public attribution {_LICENSE}"),
    ("ipl-1.0", "ibm", f"ibm public {_LICENSE}"),
    ("npl", "netscape", f"netscape public {_LICENSE}"),
    ("apsl", "apple", f"apple public source {_LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE}"),
    (
        "artistic-1.0",
        "artistic",
        f"artistic {_LICENSE_VERSION_PREFIX}1 0|perl artistic {_LICENSE}",
    ),
    ("artistic-2.0", "artistic", f"artistic {_LICENSE_VERSION_PREFIX}2(?: 0)?"),
    ("perl", "perl", "under the same terms as perl(?: 5)? itself"),
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("osl", "software", f"open software {_LICENSE}"),
    ("ecl", "educational", f"educational community {_LICENSE}"),
    ("bsl-1.0", "boost", f"boost software {_LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ("psf-2.0", "python", f"python software foundation {_LICENSE}"),
    ("php", "php", f"php {_LICENSE}"),
    ("ruby", "ruby", f"ruby (?:s )?{_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("oldap", "openldap", f"openldap public {_LICENSE}"),
    ("zpl", "zope", f"zope public {_LICENSE}"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa (?:open source )?{_LICENSE}"),
    ("upl-1.0", "permissive", f"universal permissive {_LICENSE}"),
    ("blueoak-1.0.0", "oak", f"blue oak model {_LICENSE}"),
    ("mulanpsl", "mulan", f"mulan (?:psl|permissive software {_LICENSE})"),
    (
        "cecill",
        "cecill",
        f"cecill (?:[bc] )?(?:free software )?{_LICENSE}|licence cecill",
    ),
    ("w3c", "w3c", f"w3c (?:software |document |and |notice ){{1,5}}{_LICENSE}"),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}"),
    ("ofl-1.1", "font", f"(?:sil )?open font {_LICENSE}"),
    ("ubuntu-font-1.0", "ubuntu", f"ubuntu font {_LICENSE}"),
    ("unlicense", "unlicense", "the unlicense"),
    ("sspl-1.0", "server", f"server side public {_LICENSE}"),
    ("busl-1.1", "business", f"business source {_LICENSE}"),
    ("elastic", "elastic", f"elastic {_LICENSE}"),
    ("fsl", "functional", f"functional source {_LICENSE}"),
    (
        "commons-clause",
        "commons",
        f"commons clause (?:{_LICENSE} )?(?:condition|restriction)",
    ),
    ("polyform-noncommercial", "polyform", f"polyform {_NC}"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    (
        "openrail",
        "rail",
        f"(?:creativeml|bigscience) (?:open )?rail|open rail (?:m )?{_LICENSE}",
    ),
    ("odbl-1.0", "database", f"open database {_LICENSE}"),
    ("odc-by-1.0", "commons", f"open data commons attribution {_LICENSE}"),
    ("pddl-1.0", "dedication", f"public domain dedication and {_LICENSE}"),
    ("cdla", "community", f"community data {_LICENSE} agreement"),
    ("ogl", "government", f"open government {_LICENSE}"),
    ("etalab-2.0", "ouverte", "licence ouverte"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("lal", "art", f"free art {_LICENSE}|licence art libre"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-nc", "cc", "cc by nc"),
    ("cc-by-nc-sa", "cc", "cc by (?:nc sa|sa nc)"),
    ("cc-by-nc-nd", "cc", "cc by (?:nc nd|nd nc)"),
    ("cc-by", "attribution", _CC_BY),
    ("cc-by-sa", "attribution", f"{_CC_BY} {_SA}"),
    ("cc-by-nd", "attribution", f"{_CC_BY} {_ND}"),
    ("cc-by-nc", "attribution", f"{_CC_BY} {_NC}"),
    ("cc-by-nc-sa", "attribution", f"{_CC_BY} {_NC} {_SA}"),
    ("cc-by-nc-nd", "attribution", f"{_CC_BY} {_NC} {_ND}"),
    ("cc-by", "namensnennung", "creative commons namensnennung"),
    (
        "cc-by-sa",
        "namensnennung",
        "(?:creative commons )?namensnennung weitergabe unter gleichen bedingungen",
    ),
    (
        "cc-by-nc",
        "namensnennung",
        "(?:creative commons )?namensnennung nicht ?kommerziell",
    ),
    (
        "cc-by-sa",
        "partage",
        f"(?:{_CC_BY}|attribution|paternité) partage dans les mêmes conditions",
    ),
    (
        "cc-by-nc",
        "commerciale",
        f"(?:{_CC_BY}|attribution|paternité) pas d[ ’]utilisation commerciale",
    ),
    (
        "cc-by",
        "commons",
        "creative commons (?:atribución|reconocimiento|attribuzione|atribuição)",
    ),
    (
        "cc-by-sa",
        "compartirigual",
        "(?:creative commons )?(?:atribución|reconocimiento) compartirigual",
    ),
    (
        "cc-by-nc",
        "nocomercial",
        "(?:creative commons )?(?:atribución|reconocimiento) nocomercial",
    ),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?"),
    ("cc0-1.0", "zero", "(?:creative commons|cc) zero"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated|put) (?:in|into|to) the public domain",
    ),
    (
        "public-domain",
        "domain",
        "this (?:work|file|code|software|image|text|book) is in the public domain",
    ),
    ("eula", "agreement", f"end user {_LICENSE} agreement"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
]

# Bare abbreviations and rights-reserved notices that do not specify license terms.
_HINT_RULES = [
    ("gpl", "gpl", "(?:gnu )?gpl"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl"),
    ("agpl", "agpl", "(?:gnu )?agpl"),
    ("gfdl", "gfdl", "gfdl"),
    ("cddl", "cddl", "cddl"),
    ("eupl", "eupl", "eupl"),
    ("odbl-1.0", "odbl", "odbl"),
    ("sspl-1.0", "sspl", "sspl"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("0bsd", "0bsd", "0bsd"),
    ("openrail", "openrail", "openrail"),
    ("beerware", "beerware", "beerware"),
    ("artistic", "artistic", f"artistic {_LICENSE}"),
    ("mit", "mit", f"{_GRANT_VERB} under (?:the )?mit|license mit"),
    ("bsd", "bsd", f"{_GRANT_VERB} under (?:the |a )?bsd|license bsd"),
    ("creative-commons", "commons", "creative commons"),
    ("public-domain", "domain", "public domain"),
    ("public-domain", "gemeinfrei", "gemeinfrei"),
    ("public-domain", "domaine", "dans le domaine public"),
    ("public-domain", "dominio", "(?:de|en el) dominio público"),
    (
        "non-commercial",
        "only",
        f"for (?:personal (?:and )?)?{_NC} (?:use|purposes) only",
    ),
    ("research-only", "research", "for (?:academic )?research (?:use|purposes) only"),
    ("all-rights-reserved", "reserved", "all rights? (?:are )?reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous (?:les )?droits r[ée]serv[ée]s"),
    (
        "all-rights-reserved",
        "derechos",
        "todos los derechos reservados|reservados todos los derechos",
    ),
    ("all-rights-reserved", "direitos", "todos os direitos reservados"),
    ("all-rights-reserved", "diritti", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("all-rights-reserved", "prawa", "wszelkie prawa zastrzeżone"),
    ("all-rights-reserved", "права", "[Вв]се права защищены"),
]

RULES = (
    *(LicenseRule(*rule, priority=3, confidence=0.0) for rule in _SUPPRESSION_RULES),
    *(LicenseRule(*rule, priority=2, confidence=1.0) for rule in _SPDX_TAG_RULES),
    *(LicenseRule(*rule, priority=2, confidence=0.95) for rule in _LICENSE_TEXT_RULES),
    *(
        LicenseRule(*rule, priority=1, confidence=0.8, base=True)
        for rule in _BASE_RULES
    ),
    *(LicenseRule(*rule, priority=1, confidence=0.85) for rule in _LICENSE_NAME_RULES),
    *(LicenseRule(*rule, priority=0, confidence=0.5) for rule in _HINT_RULES),
)
