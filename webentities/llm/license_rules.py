"""Regex signatures for license detection, ordered by priority.

Patterns match whole words in normalized text: lowercased, stripped of ASCII punctuation and joined by
single spaces, so "CC BY-SA 4.0" becomes "cc by sa 4 0". Every match contains one of the signature's
keywords, so the keywords serve as a prefilter. Phrases are quoted from the public license texts.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class Signature:
    """A detection rule that maps a regex pattern to a ``label``.

    When matches overlap, the lowest ``priority`` value takes precedence. A signature without a label
    only suppresses other matches.
    """

    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    confidence: float


L = "licen[sc]e"
VERSION_PREFIX = "(?:v ?|ver |version )?"
GRANTED = (
    "(?:licen[sc]ed|released|distributed|published|available|provided|offered|covered)"
)
SPDX = "spdx license identifier"
OSI = "opensource org licenses?"
CC_URL = "creativecommons org licenses"
CC_BY = "creative commons attribution"
NC = "non ?commercial"
ND = "no ?deriv(?:s|atives?|ative works)"
SA = "share ?alike"
GPL = f"general public {L}"
BY_FSF = "(?: as published by the free software foundation)?(?: either)?"
YEAR = r"(?:19|20)\d\d"

# Each entry is a (label, space-separated keywords, pattern) tuple.

# Negations and false positives that mention a license without granting it.
_NEGATIONS = (
    (
        None,
        "under",
        rf"(?:not|never|no longer|isn t|aren t) {GRANTED} under(?: the terms of)?(?: the| an?)? \S+",
    ),
    (None, "incompatible", r"incompatible with(?: the)? \S+"),
    (None, "compatible", r"not compatible with(?: the)? \S+"),
    (None, "domain", "not(?: yet)? in the public domain"),
    (None, "domain", "public domain names?"),
    (None, "unlike", r"unlike(?: the)? \S+"),
    (None, "mistake accident default", "cc by (?:mistake|accident|default)"),
    (None, "email mail", "cc by (?:e ?)?mail"),
)

# Machine-readable SPDX identifiers.
_SPDX_TAGS = (
    ("mit", "spdx", f"{SPDX} mit"),
    ("mit-0", "spdx", f"{SPDX} mit 0"),
    ("apache-2", "spdx", f"{SPDX} apache 2 0"),
    ("apache-1", "spdx", f"{SPDX} apache 1 [01]"),
    ("bsd-0", "spdx", f"{SPDX} 0bsd"),
    ("bsd-2", "spdx", f"{SPDX} bsd 2 clause"),
    ("bsd-3", "spdx", f"{SPDX} bsd 3 clause"),
    ("bsd-4", "spdx", f"{SPDX} bsd 4 clause"),
    ("gpl-2", "spdx", f"{SPDX} gpl 2 0(?: only| or later)?"),
    ("gpl-3", "spdx", f"{SPDX} gpl 3 0(?: only| or later)?"),
    ("lgpl-2", "spdx", f"{SPDX} lgpl 2 [01](?: only| or later)?"),
    ("lgpl-3", "spdx", f"{SPDX} lgpl 3 0(?: only| or later)?"),
    ("agpl-3", "spdx", f"{SPDX} agpl 3 0(?: only| or later)?"),
    ("gfdl", "spdx", f"{SPDX} gfdl 1 [123]"),
    ("mpl-1", "spdx", f"{SPDX} mpl 1 [01]"),
    ("mpl-2", "spdx", f"{SPDX} mpl 2 0"),
    ("epl-1", "spdx", f"{SPDX} epl 1 0"),
    ("epl-2", "spdx", f"{SPDX} epl 2 0"),
    ("cddl", "spdx", f"{SPDX} cddl 1 [01]"),
    ("eupl", "spdx", f"{SPDX} eupl 1 [012]"),
    ("isc", "spdx", f"{SPDX} isc"),
    ("zlib", "spdx", f"{SPDX} zlib"),
    ("boost", "spdx", f"{SPDX} bsl 1 0"),
    ("business-source", "spdx", f"{SPDX} busl 1 1"),
    ("artistic", "spdx", f"{SPDX} artistic [12] 0"),
    ("unlicense", "spdx", f"{SPDX} unlicense"),
    ("cc0", "spdx", f"{SPDX} cc0 1 0"),
    ("ofl", "spdx", f"{SPDX} ofl 1 [01]"),
    ("python", "spdx", f"{SPDX} (?:psf|python) 2 0"),
    ("postgresql", "spdx", f"{SPDX} postgresql"),
    ("proprietary", "spdx", f"{SPDX} (?:unlicensed|licenseref proprietary)"),
)

# Excerpts from license texts.
_LICENSE_TEXTS = (
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "substantial",
        "this permission notice shall be included in all copies or substantial portions",
    ),
    (
        "isc",
        "hereby",
        "distribute this software for any purpose with or without fee is hereby granted provided that",
    ),
    (
        "bsd-0",
        "hereby",
        "for any purpose with or without fee is hereby granted the software is provided",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd",
        "redistributions",
        "redistributions in binary form must reproduce the above copyright notice",
    ),
    (
        "bsd-3",
        "endorse",
        "may(?: not)? be used to endorse or promote products derived from this software",
    ),
    (
        "bsd-4",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "apache-2",
        "compliance",
        f"you may not use this file except in compliance with the {L} you may obtain a copy",
    ),
    (
        "apache-2",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    (
        "apache-2",
        "asf",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    (
        "apache-1",
        "apache",
        "this product includes software developed by the apache group",
    ),
    (
        "gpl-2",
        "freedom",
        "the licenses for most software are designed to take away your freedom",
    ),
    (
        "gpl-3",
        "copyleft",
        f"the gnu {GPL} is a free copyleft license for software and other kinds of works",
    ),
    (
        "lgpl-2",
        "designated",
        f"the lesser {GPL} applies to some specially designated software packages",
    ),
    (
        "lgpl-3",
        "incorporates",
        f"gnu lesser {GPL} incorporates the terms and conditions of version 3 of the gnu {GPL}",
    ),
    (
        "agpl-3",
        "cooperation",
        "to ensure cooperation with the community in the case of network server software",
    ),
    (
        "gfdl",
        "invariant",
        "with no invariant sections no front cover texts and no back cover texts",
    ),
    ("mpl-2", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "mpl-2",
        "secondary",
        "this source code form is incompatible with secondary licenses",
    ),
    (
        "epl",
        "eclipse",
        f"the accompanying program is provided under the terms of this eclipse public {L}",
    ),
    ("cddl", "cddl", "when distributing covered code include this cddl header"),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    ("zlib", "plainly", "altered source versions must be plainly marked as such"),
    (
        "boost",
        "processor",
        "machine executable object code generated by a source language processor",
    ),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "cc0",
        "waived",
        "ha(?:s|ve) waived all copyright and related or neighbou?ring rights",
    ),
    (
        "cc0",
        "affirmer",
        "affirmer hereby overtly fully permanently irrevocably and unconditionally waives",
    ),
    (
        "artistic",
        "semblance",
        "maintains some semblance of artistic control over the development",
    ),
    ("ofl", "font", "neither the font software nor any of its individual components"),
    ("ofl", "font", "to any person obtaining a copy of the font software"),
    ("python", "psf", "psf hereby grants licensee a nonexclusive royalty free"),
    (
        "postgresql",
        "fee",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "ms-pl",
        "governs",
        "this license governs use of the accompanying software if you use the software you accept",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "beerware",
        "beer",
        "you think this stuff is worth it you can buy me a beer in return",
    ),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "fsf-permissive",
        "royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    (
        "fsf-permissive",
        "unlimited",
        "gives unlimited permission to copy (?:and or )?distribute",
    ),
    (
        "hpnd",
        "supporting",
        "that both that copyright notice and this permission notice appear in supporting",
    ),
    ("unicode", "unicode", "to any person obtaining a copy of the unicode data files"),
    (
        "openssl",
        "openssl",
        "this product includes software developed by the openssl project",
    ),
    ("lppl", "lppl", "this work has the lppl maintenance status"),
    (
        "business-source",
        "production",
        "redistribute and make non production use of the licensed work",
    ),
    (
        "elastic",
        "hosted",
        "you may not provide the software to third parties as a hosted or managed service",
    ),
    (
        "commons-clause",
        "sell",
        "the license does not grant to you the right to sell the software",
    ),
    (
        "ogl",
        "sector",
        f"contains public sector information licensed under the open government {L}",
    ),
)

# URLs of license texts.
_LICENSE_URLS = (
    ("mit", "opensource", f"{OSI} mit(?: license)?"),
    ("mit", "mit", "mit license org"),
    ("bsd-2", "opensource", f"{OSI} bsd (?:2 clause|license php)"),
    ("bsd-3", "opensource", f"{OSI} bsd 3 clause"),
    ("isc", "opensource", f"{OSI} isc"),
    ("zlib", "opensource", f"{OSI} zlib"),
    ("apache-2", "apache", "apache org licenses license 2 0"),
    ("apache-1", "apache", "apache org licenses license 1 [01]"),
    ("gpl", "gnu", "gnu org (?:licenses|copyleft) gpl"),
    ("gpl-2", "gnu", "gnu org licenses(?: old licenses)? gpl 2 0"),
    ("gpl-3", "gnu", "gnu org licenses gpl 3 0"),
    ("lgpl", "gnu", "gnu org (?:licenses lgpl|copyleft lesser)"),
    ("lgpl-2", "gnu", "gnu org licenses(?: old licenses)? lgpl 2 [01]"),
    ("lgpl-3", "gnu", "gnu org licenses lgpl 3 0"),
    ("agpl-3", "gnu", "gnu org licenses agpl(?: 3 0)?"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
    ("mpl-1", "mozilla", "mozilla org mpl (?:mpl )?1 [01]"),
    ("mpl-2", "mozilla", "mozilla org(?: en us)? mpl 2 0"),
    ("epl-1", "eclipse", "eclipse org legal epl v10"),
    ("epl-2", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("boost", "boost", "boost org license 1 0"),
    ("unlicense", "unlicense", "unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl net"),
    ("ofl", "sil openfontlicense", "scripts sil org ofl|openfontlicense org"),
    ("lppl", "lppl", "latex project org lppl"),
    ("cc-by", "creativecommons", f"{CC_URL} by"),
    ("cc-by-sa", "creativecommons", f"{CC_URL} by sa"),
    ("cc-by-nd", "creativecommons", f"{CC_URL} by nd"),
    ("cc-by-nc", "creativecommons", f"{CC_URL} by nc"),
    ("cc-by-nc-sa", "creativecommons", f"{CC_URL} by nc sa"),
    ("cc-by-nc-nd", "creativecommons", f"{CC_URL} by (?:nc nd|nd nc)"),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero"),
    (
        "public-domain",
        "creativecommons",
        "creativecommons org (?:publicdomain mark|licenses publicdomain)",
    ),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl", "opendatacommons", "opendatacommons org licenses pddl"),
    ("ogl", "nationalarchives", "nationalarchives gov uk doc open government licence"),
)

# License names and abbreviations.
_LICENSE_NAMES = (
    ("mit", "mit", f"mit(?: x11| expat| style)? {L}d?"),
    ("mit", "mit", f"{GRANTED} under(?: the)? mit"),
    (
        "mit",
        "mit",
        "(?:sous(?: la)? licence|bajo(?: la)? licencia|sob a licença|con licenza) mit",
    ),
    ("mit", "lizenz", "unter(?: der)? mit lizenz"),
    ("mit", "expat x11", f"(?:expat|x11) {L}"),
    ("mit-0", "attribution", f"mit no attribution(?: {L})?"),
    ("apache", "apache", f"apache(?: software)? {L}d?"),
    ("apache-1", "apache", f"apache(?: software)? {L} {VERSION_PREFIX}1 [01]"),
    (
        "apache-2",
        "apache",
        f"apache(?: software| public)? {L} {VERSION_PREFIX}2(?: 0)?",
    ),
    ("apache-2", "apache", f"apache {VERSION_PREFIX}2(?: 0)? {L}d?"),
    (
        "apache-2",
        "apache",
        f"(?:under(?: the)?|{L}|licencia|licenza) apache {VERSION_PREFIX}2(?: 0)?",
    ),
    ("apache-2", "apache", f"apache lizenz {VERSION_PREFIX}2(?: 0)?"),
    ("bsd", "bsd", f"bsd(?: style| like)? {L}d?"),
    ("bsd-0", "bsd", f"(?:zero clause bsd|bsd zero clause)(?: {L})?"),
    ("bsd-2", "bsd", f"(?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: {L})?"),
    ("bsd-2", "bsd freebsd", f"(?:simplified bsd|freebsd) {L}"),
    ("bsd-3", "bsd", f"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: {L})?"),
    ("bsd-3", "bsd", f"(?:new|modified|revised) bsd {L}"),
    (
        "bsd-4",
        "bsd",
        f"(?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd) {L}",
    ),
    ("gpl", "general", f"(?:gnu )?{GPL}"),
    ("gpl", "gpl", f"gnu gpl|gpl {L}d?|under(?: the)? gpl(?! v?[1-3])"),
    (
        "gpl",
        "gnu",
        "licence publique générale gnu|licencia pública general(?: de)? gnu",
    ),
    ("gpl-1", "general", f"(?:gnu )?{GPL}{BY_FSF} {VERSION_PREFIX}1"),
    ("gpl-2", "general", f"(?:gnu )?{GPL}(?: gpl)?{BY_FSF} {VERSION_PREFIX}2(?: 0)?"),
    ("gpl-2", "general", f"version 2 of the gnu {GPL}"),
    ("gpl-2", "gpl gplv2 gpl2", f"(?:gnu )?gpl(?:v?2| {VERSION_PREFIX}2)(?: 0)?"),
    ("gpl-3", "general", f"(?:gnu )?{GPL}(?: gpl)?{BY_FSF} {VERSION_PREFIX}3(?: 0)?"),
    ("gpl-3", "general", f"version 3 of the gnu {GPL}"),
    ("gpl-3", "gpl gplv3 gpl3", f"(?:gnu )?gpl(?:v?3| {VERSION_PREFIX}3)(?: 0)?"),
    ("lgpl", "lesser library", f"(?:gnu )?(?:lesser|library)(?: gnu)? {GPL}"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl"),
    (
        "lgpl-2",
        "lesser library",
        f"(?:gnu )?(?:lesser|library) {GPL}(?: lgpl)?{BY_FSF} {VERSION_PREFIX}2(?: [01])?",
    ),
    (
        "lgpl-2",
        "lgpl lgplv2 lgpl2",
        f"(?:gnu )?lgpl(?:v?2| {VERSION_PREFIX}2)(?: [01])?",
    ),
    (
        "lgpl-3",
        "lesser",
        f"(?:gnu )?lesser {GPL}(?: lgpl)?{BY_FSF} {VERSION_PREFIX}3(?: 0)?",
    ),
    ("lgpl-3", "lgpl lgplv3 lgpl3", f"(?:gnu )?lgpl(?:v?3| {VERSION_PREFIX}3)(?: 0)?"),
    ("agpl", "affero", f"(?:gnu )?affero (?:{GPL}|gpl)"),
    ("agpl", "agpl", "(?:gnu )?agpl"),
    (
        "agpl-3",
        "affero",
        f"(?:gnu )?affero (?:{GPL}|gpl)(?: agpl)?{BY_FSF} {VERSION_PREFIX}3(?: 0)?",
    ),
    ("agpl-3", "agpl agplv3 agpl3", f"(?:gnu )?agpl(?:v?3| {VERSION_PREFIX}3)(?: 0)?"),
    ("gfdl", "documentation gfdl", f"(?:gnu )?free documentation {L}|gfdl"),
    ("gfdl", "dokumentation", "gnu lizenz für freie dokumentation"),
    ("mpl", "mozilla", f"mozilla public {L}"),
    ("mpl-1", "mozilla mpl", f"(?:mozilla public {L}|mpl) {VERSION_PREFIX}1 [01]"),
    ("mpl-2", "mozilla mpl", f"(?:mozilla public {L}|mpl) {VERSION_PREFIX}2(?: 0)?"),
    ("epl", "eclipse", f"eclipse public {L}"),
    ("epl-1", "eclipse epl", f"(?:eclipse public {L}|epl) {VERSION_PREFIX}1 0"),
    ("epl-2", "eclipse epl", f"(?:eclipse public {L}|epl) {VERSION_PREFIX}2 0"),
    (
        "cddl",
        "distribution cddl",
        f"common development and distribution {L}|cddl {VERSION_PREFIX}1 [01]",
    ),
    ("cpl", "common", f"common public {L}"),
    ("eupl", "european eupl", f"european union public {L}|eupl"),
    ("cecill", "cecill", f"cecill(?: [bc])? {L}|{L} cecill"),
    ("osl", "software", f"open software {L} {VERSION_PREFIX}[123] [01]"),
    ("afl", "academic", f"academic free {L}"),
    ("ecl", "educational", f"educational community {L}"),
    ("isc", "isc", f"isc {L}d?"),
    ("zlib", "zlib", f"zlib(?: libpng)? {L}"),
    ("boost", "boost", f"boost software {L}"),
    ("artistic", "artistic", f"perl artistic {L}|artistic {L} {VERSION_PREFIX}[12] 0"),
    ("artistic", "perl", "under the same terms as perl(?: 5)? itself"),
    ("python", "python psf", f"(?:python software foundation|psf) {L}"),
    ("php", "php", f"php {L} {VERSION_PREFIX}3 0?[01]"),
    ("ruby", "ruby", f"ruby(?: s)? {L}"),
    ("postgresql", "postgresql", f"postgresql {L}"),
    ("openssl", "openssl", f"openssl {L}"),
    ("ncsa", "ncsa", f"ncsa open source {L}"),
    ("upl", "permissive", f"universal permissive {L}"),
    ("ms-pl", "microsoft", f"microsoft public {L}"),
    ("ms-rl", "reciprocal", f"microsoft reciprocal {L}"),
    ("apsl", "apple", f"apple public source {L}"),
    ("mulan", "mulan", f"mulan (?:psl|permissive software {L})"),
    ("blue-oak", "oak", f"blue oak model {L}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document|software and document|software notice and) {L}",
    ),
    ("lppl", "latex", f"latex project public {L}"),
    ("ofl", "font", f"(?:sil )?open font {L}"),
    ("unlicense", "unlicense", "the unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("sspl", "server sspl", f"server side public {L}|sspl {VERSION_PREFIX}1"),
    ("business-source", "business", f"business source {L}"),
    ("elastic", "elastic", f"elastic {L}"),
    ("commons-clause", "clause", f"commons clause(?: {L} condition)?"),
    (
        "polyform",
        "polyform",
        f"polyform (?:{NC}|strict|shield|perimeter|small business|free trial) {L}",
    ),
    ("rail", "openrail rail responsible", f"open ?rail m|responsible ai {L}"),
    ("cc", "creative", f"creative commons(?: {L}d?)?"),
    ("cc-by", "cc", "cc by"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-nc", "cc", "cc by nc"),
    ("cc-by-nc-sa", "cc", "cc by nc sa"),
    ("cc-by-nc-nd", "cc", "cc by (?:nc nd|nd nc)"),
    ("cc-by", "attribution", CC_BY),
    ("cc-by-sa", "attribution", f"{CC_BY} {SA}"),
    ("cc-by-nd", "attribution", f"{CC_BY} {ND}"),
    ("cc-by-nc", "attribution", f"{CC_BY} {NC}"),
    ("cc-by-nc-sa", "attribution", f"{CC_BY} {NC} {SA}"),
    ("cc-by-nc-nd", "attribution", f"{CC_BY} {NC} {ND}"),
    ("cc-by", "namensnennung", "creative commons namensnennung"),
    (
        "cc-by-sa",
        "namensnennung",
        "(?:creative commons )?namensnennung weitergabe unter gleichen bedingungen",
    ),
    (
        "cc-by-nd",
        "namensnennung",
        "(?:creative commons )?namensnennung keine bearbeitung(?:en)?",
    ),
    (
        "cc-by-nc",
        "namensnennung",
        "(?:creative commons )?namensnennung nicht ?kommerziell",
    ),
    (
        "cc-by-sa",
        "partage",
        "(?:creative commons )?(?:attribution|paternité) partage dans les mêmes conditions",
    ),
    (
        "cc-by-nd",
        "modification",
        "(?:creative commons )?(?:attribution|paternité) pas de modification",
    ),
    (
        "cc-by-nc",
        "commerciale",
        "(?:creative commons )?(?:attribution|paternité) pas d[ ’]utilisation commerciale",
    ),
    (
        "cc-by",
        "atribución reconocimiento",
        "creative commons (?:atribución|reconocimiento)",
    ),
    (
        "cc-by-sa",
        "atribución reconocimiento",
        "(?:creative commons )?(?:atribución|reconocimiento) compartir ?igual",
    ),
    ("cc-by-nd", "atribución", "(?:creative commons )?atribución sin ?derivadas"),
    (
        "cc-by-nc",
        "atribución reconocimiento",
        "(?:creative commons )?(?:atribución|reconocimiento) no ?comercial",
    ),
    (
        "cc0",
        "cc0",
        "(?:creative commons )?cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?",
    ),
    ("cc0", "zero", "(?:creative commons|cc) zero"),
    ("odbl", "database odbl", f"open database {L}|odbl"),
    ("odc-by", "attribution odc", f"open data commons attribution {L}|odc by"),
    ("pddl", "dedication", f"public domain dedication and {L}"),
    (
        "cdla",
        "community cdla",
        f"community data {L} agreement|cdla (?:permissive|sharing)",
    ),
    ("ogl", "government", f"open government {L}"),
    (
        "etalab",
        "ouverte",
        "licence ouverte (?:etalab|open licence|version [12]|v?[12] 0)",
    ),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("free-art", "art", f"free art {L}|licence art libre"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated|put|is|are) (?:in|into|to) the public domain",
    ),
    ("public-domain", "gemeinfrei", "(?:ist|sind) gemeinfrei"),
    (
        "public-domain",
        "domaine dominio",
        "(?:est|sont) dans le domaine public|(?:es|son) de dominio público",
    ),
)

# Rights notices and usage restrictions that do not name a license.
_RIGHTS_NOTICES = (
    ("all-rights-reserved", "reserved", "all rights?(?: are)? reserved"),
    (
        "all-rights-reserved",
        "vorbehalten",
        "alle rechte(?: sind| bleiben)? vorbehalten",
    ),
    (
        "all-rights-reserved",
        "droits",
        "tous(?: les)? droits(?: sont)? r[éÉe]serv[éÉe]s",
    ),
    (
        "all-rights-reserved",
        "derechos",
        "todos los derechos reservados|reservados todos los derechos",
    ),
    ("all-rights-reserved", "direitos", "todos os direitos reservados"),
    ("all-rights-reserved", "diritti", "tutti i diritti(?: sono)? riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("all-rights-reserved", "wszelkie", "wszelkie prawa zastrzeżone"),
    (
        "all-rights-reserved",
        "rättigheter",
        "alla rättigheter (?:förbehållna|reserverade)",
    ),
    ("all-rights-reserved", "права", "[Вв]се права защищены"),
    ("all-rights-reserved", "hakları", "tüm hakları saklıdır"),
    ("some-rights-reserved", "reserved", "some rights reserved"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "agreement", f"end user {L} agreement"),
    ("proprietary", "sold", "is licen[sc]ed not sold"),
    ("proprietary", "internal", "for internal use only"),
    ("no-copying", "reproduced", r"no part of this \S+ may be reproduced"),
    (
        "no-copying",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    (
        "no-copying",
        "prohibited",
        r"unauthori[sz]ed (?:copying|reproduction|distribution)(?: \S+){0,8} prohibited",
    ),
    (
        "no-copying",
        "permission",
        r"not be (?:copied|reproduced|redistributed)(?: \S+){0,12} written permission",
    ),
    ("no-copying", "nachdruck", "nachdruck (?:verboten|nur mit genehmigung)"),
    (
        "no-copying",
        "interdite",
        "reproduction(?: même partielle)?(?: est)?(?: strictement)? interdite",
    ),
    ("no-copying", "prohibida", "prohibida (?:su|la) reproducción"),
    (
        "non-commercial",
        "commercial noncommercial",
        f"for(?: personal(?: and)?)? {NC} (?:use|purposes) only",
    ),
    (
        "non-commercial",
        "commercial",
        "not for commercial use|commercial use is (?:prohibited|not permitted)",
    ),
    ("research-only", "research", "for (?:academic )?research (?:use|purposes) only"),
    ("no-mining", "mining", "(?:rights|those) for text and data mining"),
    ("no-mining", "mining", "text and data mining is (?:prohibited|reserved)"),
    (
        "no-mining",
        "train training",
        "not be used (?:to train|for training) (?:ai|machine learning|language) models",
    ),
    ("copyright", "copyright copr", f"(?:copyright|copr)(?: c| ©)? ©?{YEAR}"),
    ("copyright", "©", f"© {YEAR}"),
    ("copyright", "urheberrechtlich", "urheberrechtlich geschützt"),
)

# Signature groups in priority order, each paired with its confidence score.
_SIGNATURE_GROUPS = (
    (_NEGATIONS, 0.0),
    (_SPDX_TAGS, 1.0),
    (_LICENSE_TEXTS, 0.95),
    (_LICENSE_URLS, 0.9),
    (_LICENSE_NAMES, 0.8),
    (_RIGHTS_NOTICES, 0.6),
)

SIGNATURES = tuple(
    Signature(label, tuple(keywords.split()), pattern, priority, confidence)
    for priority, (entries, confidence) in enumerate(_SIGNATURE_GROUPS)
    for label, keywords, pattern in entries
)
