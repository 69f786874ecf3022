"""Pattern rules for detecting licences and rights statements.

Patterns match whole words in normalised text: A to Z are lower-cased, and every run of
non-alphanumeric ASCII characters is replaced by one space, so ``GPL-2.0`` becomes ``gpl 2 0``.
UPPERCASE words are the rule's keywords: every match contains them, and the pattern is evaluated
only on texts that contain all of them. Labels follow SPDX identifiers where one applies.
"""

import re
from collections.abc import Iterator
from enum import IntEnum
from typing import NamedTuple


class EvidenceType(IntEnum):
    """The kind of evidence a rule matches. Higher values take priority when detections overlap."""

    MENTION = 1
    NAME = 2
    VERSIONED_NAME = 3
    LEGAL_TEXT = 4
    TAG = 5


CONFIDENCE = {
    EvidenceType.MENTION: 0.4,
    EvidenceType.NAME: 0.7,
    EvidenceType.VERSIONED_NAME: 0.9,
    EvidenceType.LEGAL_TEXT: 0.95,
    EvidenceType.TAG: 1.0,
}


class Rule(NamedTuple):
    """A detection rule. The whole pattern is lower-cased, so it can't use escapes like ``\\S``.

    ``after`` is an optional bounded-length lookbehind that must directly precede the match.
    """

    label: str
    pattern: str
    priority: EvidenceType
    after: str = ""

    @property
    def keywords(self) -> list[str]:
        """The words a text must contain for the pattern to be evaluated."""
        uppercase_words = re.findall(
            r"\b[A-Z0-9]*[A-Z][A-Z0-9]*\b", f"{self.after} {self.pattern}"
        )
        return [word.lower() for word in uppercase_words]


_LICENSE = "licen[sc]e"
_VERSION = "(version |ver |v |v)?"
_OR_LATER = "or (at your option )?(any )?(later|newer|higher)( version)?"
_LICENSED_UNDER = (
    "(licen[sc]ed|released|distributed|published|available|provided) under"
    "( the terms of)?( the| an?)?"
)
_SPDX = "SPDX license identifier"
_CC = "creative COMMONS attribution"
_CC_URL = "CREATIVECOMMONS org licenses"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(s|atives|ative works)"
_BY_FSF = "as published by the free software FOUNDATION"

# The three phrases that nearly every rights audit checks for.
COMMON_PHRASES = (
    Rule("cc-by", "CC by", EvidenceType.NAME),
    Rule("gpl", "GENERAL PUBLIC LICENSE", EvidenceType.NAME),
    Rule("reserved", "all RIGHTS RESERVED", EvidenceType.NAME),
)

# Labels used below that are SPDX identifiers but contain no digit.
_UNVERSIONED_IDENTIFIERS = (
    "beerware fsfap fsful hpnd isc json mit ms-pl ms-rl ncsa openssl postgresql ruby unlicense vim"
    " wtfpl zlib"
).split()
# _OPERAND matches one licence in an SPDX expression plus the operator that follows it.
# _EARLIER_OPERANDS matches the start of a tag, up to at most its third operator.
_QUALIFIER = (
    "( ([0-9][^ ]{0,3}|only|or later|clause|by|nc|nd|sa|pl|rl|with .{1,20} exception))?"
)
_OPERAND = f" [^ ]{{1,20}}{_QUALIFIER * 6} (and|or)"
_EARLIER_OPERANDS = f"{_SPDX}{_OPERAND}({_OPERAND})?({_OPERAND})?"

_LEGAL_TEXTS = [
    (
        "0bsd",
        "distribute this software for any purpose with or without FEE is HEREBY granted"
        " the software is",
    ),
    (
        "afl-3.0",
        f"this ACADEMIC free {_LICENSE} the {_LICENSE} applies to any original work of AUTHORSHIP",
    ),
    (
        "agpl-3.0",
        "specifically designed to ensure COOPERATION with the community in the case of"
        " NETWORK server",
    ),
    (
        "agpl-3.0-or-later",
        f"gnu AFFERO general public {_LICENSE} {_BY_FSF} either version 3",
    ),
    (
        "apache-1.1",
        "this product includes software developed by the APACHE software FOUNDATION",
    ),
    (
        "apache-2.0",
        f"APACHE {_LICENSE} version 2 0 the {_LICENSE} you may not use this file except"
        " in COMPLIANCE",
    ),
    (
        "apache-2.0",
        "licensed to the APACHE software foundation ASF under one or more contributor",
    ),
    (
        "artistic-1.0",
        "the INTENT of this document is to state the conditions under which a PACKAGE"
        " may be copied",
    ),
    (
        "artistic-2.0",
        "ESTABLISHES the terms under which a given free software PACKAGE may be copied",
    ),
    ("beerware", "you think this STUFF is worth it you can buy me a BEER in return"),
    (
        "bsd",
        "REDISTRIBUTION and use in source and BINARY forms with or without modification"
        " are permitted",
    ),
    (
        "bsd-3-clause",
        "may be used to ENDORSE or PROMOTE products derived from this software",
    ),
    (
        "bsd-4-clause",
        "all ADVERTISING materials MENTIONING features or use of this software must display",
    ),
    (
        "bsl-1.0",
        "permission is HEREBY granted free of charge to any person or ORGANIZATION"
        " obtaining a copy",
    ),
    (
        "busl-1.1",
        "effective on the change date or the FOURTH ANNIVERSARY of the first publicly available",
    ),
    (
        "cc0-1.0",
        "has (waived all copyright|dedicated all copyright) and RELATED (or|and)"
        " neighbou?ring RIGHTS",
    ),
    (
        "cddl-1.0",
        "when distributing COVERED code include this CDDL header in each file",
    ),
    (
        "cecill",
        f"this software is GOVERNED by the CECILL( [bc])? {_LICENSE} under french law",
    ),
    (
        "elastic-2.0",
        "you may not provide the software to third parties as a HOSTED or MANAGED service",
    ),
    (
        "epl",
        f"the ACCOMPANYING program is provided under the terms of this ECLIPSE public {_LICENSE}",
    ),
    (
        "fsfap",
        "COPYING and distribution of this file with or without modification are"
        " permitted in any MEDIUM",
    ),
    (
        "fsful",
        "the free software FOUNDATION gives UNLIMITED permission to copy( and or)? distribute",
    ),
    (
        "gfdl",
        "with no INVARIANT sections (with )?no front cover texts and (with )?no back cover texts",
    ),
    (
        "gpl-2.0",
        f"gnu GENERAL public {_LICENSE} (version 2 {_BY_FSF}|{_BY_FSF} version 2)",
    ),
    ("gpl-2.0-or-later", f"gnu GENERAL public {_LICENSE} {_BY_FSF} either version 2"),
    (
        "gpl-3.0",
        f"gnu GENERAL public {_LICENSE} is a free COPYLEFT {_LICENSE} for software",
    ),
    ("gpl-3.0-or-later", f"gnu GENERAL public {_LICENSE} {_BY_FSF} either version 3"),
    ("gutenberg", "this EBOOK is for the use of anyone ANYWHERE"),
    (
        "hpnd",
        "both that copyright notice and this permission notice APPEAR in SUPPORTING documentation",
    ),
    (
        "isc",
        "distribute this software for any purpose with or without FEE is HEREBY granted"
        " provided that",
    ),
    ("json", "the software SHALL be used for good not EVIL"),
    (
        "lgpl-2.0-or-later",
        f"gnu LIBRARY general public {_LICENSE} {_BY_FSF} either version 2",
    ),
    (
        "lgpl-2.1-or-later",
        f"gnu LESSER general public {_LICENSE} {_BY_FSF} either version 2 1",
    ),
    (
        "lgpl-3.0-or-later",
        f"gnu LESSER general public {_LICENSE} {_BY_FSF} either version 3",
    ),
    ("lppl", "this work has the LPPL maintenance status"),
    (
        "mit",
        "permission is HEREBY granted free of charge to any person OBTAINING a copy of"
        " this software",
    ),
    (
        "mit",
        "this permission notice shall be included in all copies or SUBSTANTIAL PORTIONS"
        " of the software",
    ),
    (
        "mpl-1.1",
        f"the contents of this file are subject to the MOZILLA public {_LICENSE} version 1 1",
    ),
    (
        "mpl-2.0",
        f"this source code form is subject to the terms of the MOZILLA public {_LICENSE} v 2 0",
    ),
    (
        "ms-pl",
        f"this {_LICENSE} GOVERNS use of the ACCOMPANYING software if you use the software",
    ),
    (
        "ncsa",
        "to DEAL with the software without RESTRICTION including without limitation",
    ),
    (
        "ofl-1.1",
        "the OFL allows the licensed FONTS to be used studied modified and redistributed freely",
    ),
    (
        "openssl",
        "includes software developed by the OPENSSL project for use in the openssl toolkit",
    ),
    ("php-3.01", "this product includes PHP( software)? FREELY available from"),
    (
        "postgresql",
        "for any purpose without FEE and without a written AGREEMENT is hereby granted",
    ),
    (
        "proprietary",
        "no PART of this (publication|book|work|document|website|material) may be REPRODUCED",
    ),
    (
        "proprietary",
        "unauthori[sz]ed COPYING of this (file|software)( via any medium)? is("
        " strictly)? PROHIBITED",
    ),
    ("proprietary", "may not be published BROADCAST REWRITTEN or redistributed"),
    (
        "sspl-1.0",
        "you must make the SERVICE source code available via network DOWNLOAD to everyone",
    ),
    ("unicode", "to any person OBTAINING a copy of the UNICODE data files"),
    (
        "unlicense",
        "this is free and UNENCUMBERED software released into the public domain",
    ),
    (
        "upl-1.0",
        "any piece of software and or hardware listed in the LRGRWRKS txt file",
    ),
    (
        "w3c",
        "by OBTAINING( using)? and or copying this work you the LICENSEE agree that you have read",
    ),
    (
        "x11",
        "except as contained in this notice the name of the x CONSORTIUM shall not be used",
    ),
    ("zlib", "the origin of this software must not be MISREPRESENTED"),
]

_VERSIONED_NAMES = [
    ("afl-2.1", f"ACADEMIC free {_LICENSE} {_VERSION}2 1"),
    ("afl-3.0", f"ACADEMIC free {_LICENSE} (afl )?{_VERSION}3( 0)?"),
    ("agpl-1.0", f"AFFERO general public {_LICENSE} {_VERSION}1( 0)?"),
    (
        "agpl-3.0",
        f"(gnu )?AFFERO (general public {_LICENSE}|gpl) (agpl )?{_VERSION}3( 0)?",
    ),
    ("agpl-3.0", f"AGPL {_VERSION}3( 0)?"),
    ("agpl-3.0", "AGPLV3"),
    ("apache-1.0", f"APACHE (software )?{_LICENSE} {_VERSION}1 0"),
    ("apache-1.1", f"APACHE (software )?{_LICENSE} {_VERSION}1 1"),
    ("apache-2.0", f"APACHE (software )?{_LICENSE} {_VERSION}2( 0)?"),
    ("apache-2.0", f"APACHE {_VERSION}2( 0)? {_LICENSE}d?"),
    ("apache-2.0", f"({_LICENSED_UNDER}|{_LICENSE}) APACHE {_VERSION}2( 0)?"),
    ("apache-2.0", "APACHE org licenses license 2 0"),
    ("apsl-2.0", f"APPLE public SOURCE {_LICENSE} {_VERSION}2( 0)?"),
    ("artistic-1.0", f"ARTISTIC {_LICENSE} {_VERSION}1( 0)?"),
    ("artistic-2.0", f"ARTISTIC {_LICENSE} {_VERSION}2( 0)?"),
    ("blueoak-1.0.0", f"blue OAK model {_LICENSE}( {_VERSION}1 0 0)?"),
    ("bsd-2-clause", f"BSD (2|two) clause( simplified)?( {_LICENSE})?"),
    ("bsd-2-clause", f"((2|two) clause|simplified) BSD( {_LICENSE})?"),
    ("bsd-2-clause", f"FREEBSD {_LICENSE}"),
    ("bsd-3-clause", f"BSD (3|three) clause( new or revised)?( {_LICENSE})?"),
    ("bsd-3-clause", f"((3|three) clause|new|modified|revised) BSD {_LICENSE}"),
    ("bsd-4-clause", f"BSD (4|four) clause( {_LICENSE})?"),
    ("bsd-4-clause", f"((4|four) clause|original) BSD {_LICENSE}"),
    ("0bsd", f"(BSD zero clause|zero clause BSD)( {_LICENSE})?"),
    ("bsl-1.0", f"BOOST software {_LICENSE}( {_VERSION}1 0)?"),
    ("busl-1.1", f"BUSINESS SOURCE {_LICENSE}( {_VERSION}1 1)?"),
    ("cc-by-2.0", "CC by 2 0"),
    ("cc-by-2.5", "CC by 2 5"),
    ("cc-by-3.0", "CC by 3 0"),
    ("cc-by-3.0", f"{_CC} ({_LICENSE} )?3 0"),
    ("cc-by-3.0", f"{_CC_URL} by 3 0"),
    ("cc-by-4.0", "CC by 4 0"),
    ("cc-by-4.0", f"{_CC} ({_LICENSE} )?4 0"),
    ("cc-by-4.0", f"{_CC_URL} by 4 0"),
    ("cc-by-nc-3.0", "CC by NC 3 0"),
    ("cc-by-nc-4.0", "CC by NC 4 0"),
    ("cc-by-nc-4.0", f"{_CC} {_NC} 4 0"),
    ("cc-by-nc-nd-3.0", "CC by NC nd 3 0"),
    ("cc-by-nc-nd-4.0", "CC by NC nd 4 0"),
    ("cc-by-nc-nd-4.0", f"{_CC} {_NC} {_ND} 4 0"),
    ("cc-by-nc-sa-3.0", "CC by NC sa 3 0"),
    ("cc-by-nc-sa-4.0", "CC by NC sa 4 0"),
    ("cc-by-nc-sa-4.0", f"{_CC} {_NC} {_SA} 4 0"),
    ("cc-by-nd-3.0", "CC by nd 3 0"),
    ("cc-by-nd-4.0", "CC by nd 4 0"),
    ("cc-by-nd-4.0", f"{_CC} {_ND} 4 0"),
    ("cc-by-sa-2.0", "CC by sa 2 0"),
    ("cc-by-sa-3.0", "CC by sa 3 0"),
    ("cc-by-sa-3.0", f"{_CC} {_SA} ({_LICENSE} )?3 0"),
    ("cc-by-sa-4.0", "CC by sa 4 0"),
    ("cc-by-sa-4.0", f"{_CC} {_SA} ({_LICENSE} )?4 0"),
    ("cc0-1.0", "CC0 1 0( universal)?( public domain dedication)?"),
    ("cc0-1.0", "CREATIVECOMMONS org publicdomain zero 1 0"),
    (
        "cddl-1.0",
        f"common DEVELOPMENT and DISTRIBUTION {_LICENSE} (cddl )?{_VERSION}1 0",
    ),
    (
        "cddl-1.1",
        f"common DEVELOPMENT and DISTRIBUTION {_LICENSE} (cddl )?{_VERSION}1 1",
    ),
    ("cdla-permissive-2.0", f"CDLA permissive {_VERSION}2 0"),
    ("cdla-sharing-1.0", f"CDLA sharing {_VERSION}1 0"),
    ("cecill-2.1", f"CECILL ({_LICENSE} )?{_VERSION}2 1"),
    ("cpl-1.0", f"COMMON PUBLIC {_LICENSE} {_VERSION}1 0"),
    ("dl-de-by-2.0", f"DATENLIZENZ deutschland namensnennung {_VERSION}2 0"),
    ("ecl-2.0", f"EDUCATIONAL COMMUNITY {_LICENSE} {_VERSION}2 0"),
    ("elastic-2.0", f"ELASTIC {_LICENSE} {_VERSION}2( 0)?"),
    ("epl-1.0", f"ECLIPSE public {_LICENSE} (epl )?{_VERSION}1( 0)?"),
    ("epl-2.0", f"ECLIPSE public {_LICENSE} (epl )?{_VERSION}2( 0)?"),
    ("epl-2.0", "ECLIPSE org legal EPL (2 0|v20)"),
    ("etalab-2.0", f"licence OUVERTE (open licence |etalab )?{_VERSION}2 0"),
    ("eupl-1.1", f"EUPL {_VERSION}1 1"),
    ("eupl-1.2", f"EUPL {_VERSION}1 2"),
    ("gfdl-1.2", f"GNU free DOCUMENTATION {_LICENSE} {_VERSION}1 2"),
    ("gfdl-1.3", f"GNU free DOCUMENTATION {_LICENSE} {_VERSION}1 3"),
    ("gpl-1.0", f"GNU general public {_LICENSE} {_VERSION}1( 0)?"),
    ("gpl-2.0", f"(gnu )?GENERAL PUBLIC {_LICENSE} (gpl )?{_VERSION}2( 0)?"),
    ("gpl-2.0", f"(gnu )?GPL {_VERSION}2( 0)?"),
    ("gpl-2.0", "GPLV2"),
    (
        "gpl-2.0-or-later",
        f"(gnu )?GENERAL PUBLIC {_LICENSE} {_VERSION}2( 0)? {_OR_LATER}",
    ),
    ("gpl-2.0-or-later", f"(gnu )?GPL {_VERSION}2( 0)? {_OR_LATER}"),
    ("gpl-2.0-or-later", f"GPLV2 {_OR_LATER}"),
    ("gpl-3.0", f"(gnu )?GENERAL PUBLIC {_LICENSE} (gpl )?{_VERSION}3( 0)?"),
    ("gpl-3.0", f"(gnu )?GPL {_VERSION}3( 0)?"),
    ("gpl-3.0", "GPLV3"),
    (
        "gpl-3.0-or-later",
        f"(gnu )?GENERAL PUBLIC {_LICENSE} {_VERSION}3( 0)? {_OR_LATER}",
    ),
    ("gpl-3.0-or-later", f"(gnu )?GPL {_VERSION}3( 0)? {_OR_LATER}"),
    ("gpl-3.0-or-later", f"GPLV3 {_OR_LATER}"),
    (
        "lgpl-2.0",
        f"(gnu )?LIBRARY GENERAL public {_LICENSE} {_VERSION}2( 0)?( {_OR_LATER})?",
    ),
    (
        "lgpl-2.1",
        f"(gnu )?LESSER general public {_LICENSE} (lgpl )?{_VERSION}2 1( {_OR_LATER})?",
    ),
    ("lgpl-2.1", f"LGPL {_VERSION}2 1"),
    ("lgpl-2.1", "LGPLV2 1"),
    (
        "lgpl-3.0",
        f"(gnu )?LESSER general public {_LICENSE} (lgpl )?{_VERSION}3( 0)?( {_OR_LATER})?",
    ),
    ("lgpl-3.0", f"LGPL {_VERSION}3( 0)?"),
    ("lgpl-3.0", "LGPLV3"),
    ("lppl-1.3c", f"LATEX project public {_LICENSE} (either )?{_VERSION}1 3c?"),
    ("mit", "OPENSOURCE org licenses? MIT"),
    ("mit-0", f"MIT no ATTRIBUTION( {_LICENSE})?"),
    ("mpl-1.1", f"MOZILLA public {_LICENSE} (mpl )?{_VERSION}1 1"),
    ("mpl-2.0", f"MOZILLA public {_LICENSE} (mpl )?{_VERSION}2( 0)?"),
    ("mpl-2.0", f"MPL {_VERSION}2 0"),
    ("mulanpsl-2.0", f"MULAN (psl|permissive software {_LICENSE}) {_VERSION}2"),
    ("nasa-1.3", f"NASA open source agreement {_VERSION}1 3"),
    ("odbl-1.0", f"OPEN DATABASE {_LICENSE} (odbl )?{_VERSION}1 0"),
    ("ofl-1.1", f"(sil )?open FONT {_LICENSE} {_VERSION}1 1"),
    ("ogl-uk-3.0", f"OPEN GOVERNMENT {_LICENSE} {_VERSION}3( 0)?"),
    ("osl-3.0", f"OPEN SOFTWARE {_LICENSE} (osl )?{_VERSION}3 0"),
    ("php-3.01", f"(version 3 01 of the PHP {_LICENSE}|PHP {_LICENSE} {_VERSION}3 01)"),
    ("python-2.0", f"PYTHON software FOUNDATION {_LICENSE}( {_VERSION}2)?"),
    ("sspl-1.0", f"SERVER SIDE public {_LICENSE}( {_VERSION}1)?"),
    ("upl-1.0", f"universal PERMISSIVE {_LICENSE}( upl)?( {_VERSION}1 0)?"),
    ("zpl-2.1", f"ZOPE public {_LICENSE} (zpl )?{_VERSION}2 1"),
]

_NAMES = [
    ("agpl", f"(gnu )?AFFERO (general public {_LICENSE}|gpl)"),
    ("apache", f"APACHE (software )?{_LICENSE}"),
    ("artistic", f"({_LICENSED_UNDER}|perl) ARTISTIC {_LICENSE}"),
    ("artistic", "under the same terms as PERL (5 )?itself"),
    ("bsd", f"BSD (style )?{_LICENSE}d?"),
    ("cc-by", _CC),
    ("cc-by", f"{_CC_URL} by"),
    (
        "cc-by",
        "creative COMMONS (namensnennung|atribución|reconocimiento|paternité|attribuzione)",
    ),
    ("cc-by-nc", "CC by NC"),
    ("cc-by-nc", f"{_CC} {_NC}"),
    ("cc-by-nc", f"{_CC_URL} by nc"),
    ("cc-by-nc-nd", "CC by NC nd"),
    ("cc-by-nc-nd", f"{_CC} {_NC} {_ND}"),
    ("cc-by-nc-nd", f"{_CC_URL} by nc nd"),
    ("cc-by-nc-sa", "CC by NC sa"),
    ("cc-by-nc-sa", f"{_CC} {_NC} {_SA}"),
    ("cc-by-nc-sa", f"{_CC_URL} by nc sa"),
    ("cc-by-nd", "CC by nd"),
    ("cc-by-nd", f"{_CC} {_ND}"),
    ("cc-by-nd", f"{_CC_URL} by nd"),
    ("cc-by-sa", "CC by sa"),
    ("cc-by-sa", f"{_CC} {_SA}"),
    ("cc-by-sa", f"{_CC_URL} by sa"),
    ("cc0-1.0", "creative COMMONS (zero|cc0)"),
    ("cddl", f"common DEVELOPMENT and DISTRIBUTION {_LICENSE}"),
    ("cdla", f"COMMUNITY data {_LICENSE} AGREEMENT"),
    ("crown-copyright", "CROWN COPYRIGHT"),
    ("epl", f"ECLIPSE public {_LICENSE}"),
    ("eupl", f"EUROPEAN UNION public {_LICENSE}"),
    ("gfdl", f"GNU free DOCUMENTATION {_LICENSE}"),
    ("gpl", f"GNU (general public {_LICENSE}|public {_LICENSE}|gpl)"),
    ("gpl", "licence PUBLIQUE générale( gnu)?"),
    ("gpl", "LICENCIA pública general( de)?( gnu)?"),
    ("gutenberg", f"project GUTENBERG (tm )?{_LICENSE}"),
    ("isc", f"ISC {_LICENSE}d?"),
    ("lal", "licence art LIBRE"),
    ("lgpl", f"(gnu )?(lesser|library) GENERAL PUBLIC {_LICENSE}"),
    ("lppl", f"LATEX project public {_LICENSE}"),
    ("mit", "MIT (style |x11 |expat )?LICENSE"),
    ("mit", "MIT (style )?LICENCE"),
    ("mit", "MIT LICENSED"),
    ("mit", "LICENSE MIT"),
    ("mit", "(licen[sc]ed|released|distributed|available) UNDER (the )?MIT"),
    ("mpl", f"MOZILLA public {_LICENSE}"),
    ("ms-pl", f"MICROSOFT public {_LICENSE}"),
    ("ms-rl", f"MICROSOFT RECIPROCAL {_LICENSE}"),
    ("ncsa", f"(university of illinois )?NCSA open source {_LICENSE}"),
    (
        "no-ai-training",
        "(may|must|shall) not be used (for|to) TRAIN (ai|artificial intelligence|machine learning)",
    ),
    (
        "no-ai-training",
        "including (those |rights )?for text and data MINING( and)? (ai )?TRAINING",
    ),
    ("non-commercial", "for (personal (and )?)?non COMMERCIAL (use|purposes) only"),
    ("non-commercial", "for (personal (and )?)?NONCOMMERCIAL (use|purposes) only"),
    ("odbl", f"OPEN DATABASE {_LICENSE}"),
    ("odc-by", f"open data COMMONS attribution {_LICENSE}"),
    ("ofl", f"(sil )?open FONT {_LICENSE}"),
    ("ogl", f"OPEN GOVERNMENT {_LICENSE}"),
    ("openrail", "(creativeml |bigscience )?OPENRAIL( m)?"),
    ("pddl", f"public DOMAIN DEDICATION and {_LICENSE}"),
    (
        "polyform",
        f"POLYFORM (noncommercial|shield|strict|small business|free trial) {_LICENSE}",
    ),
    ("proprietary", "(PROPRIETARY and CONFIDENTIAL|CONFIDENTIAL and PROPRIETARY)"),
    ("proprietary", f"end USER {_LICENSE} AGREEMENT"),
    (
        "public-domain",
        "(released|placed|dedicated|is|are) (in|into|to) the PUBLIC DOMAIN",
    ),
    ("public-domain", "PUBLIC DOMAIN mark( 1 0)?"),
    ("public-domain", "no RIGHTS RESERVED"),
    ("reserved", "alle rechte VORBEHALTEN"),
    ("reserved", "alle rechten VOORBEHOUDEN"),
    ("reserved", "tous (les )?DROITS (sont )?r[eéÉ]serv[eéÉ]s"),
    ("reserved", "todos (los derechos|os direitos) RESERVADOS"),
    ("reserved", "tutti i diritti (sono )?RISERVATI"),
    ("reserved", "WSZELKIE prawa zastrze[zżŻ]one"),
    ("ruby", f"{_LICENSED_UNDER} RUBY {_LICENSE}"),
    ("unlicense", "the UNLICENSE|UNLICENSE org"),
    ("vim", f"VIM {_LICENSE}"),
    ("wtfpl", "WTFPL"),
    ("zlib", f"ZLIB (libpng )?{_LICENSE}"),
]

_MENTIONS = [
    ("agpl", "AGPL"),
    ("cc", "creative COMMONS"),
    ("cc", "some RIGHTS RESERVED"),
    ("cc0-1.0", "CC0"),
    ("cddl", "CDDL"),
    ("copyright", "COPYRIGHT (c |© ?)?(19|20)[0-9][0-9]"),
    ("copyright", "URHEBERRECHTLICH geschützt"),
    ("eupl", "EUPL"),
    ("gfdl", "GFDL"),
    ("gpl", "GPL"),
    ("lgpl", "LGPL"),
    ("odbl", "ODBL"),
    ("proprietary", "EULA"),
    ("proprietary", "(reprinted|reproduced|used) (with|by) (kind )?PERMISSION"),
    ("unknown", f"LICENSED UNDER (the |an? )?([^ ]+ ){{1,5}}?{_LICENSE}"),
    ("unknown", "SEE (the )?(accompanying )?(file LICENSE|LICENSE (file|txt|md))"),
]


def _generate_spdx_rules() -> Iterator[Rule]:
    """Yield two rules per known SPDX identifier, then a fallback for unknown identifiers.

    One rule matches the identifier at the start of a tag, the other after AND or OR.
    """
    labels = {
        label for label, _ in (*_LEGAL_TEXTS, *_VERSIONED_NAMES, *_NAMES, *_MENTIONS)
    }
    versioned_labels = {label for label in labels if re.search("[0-9]", label)}
    for label in sorted({*versioned_labels, *_UNVERSIONED_IDENTIFIERS}):
        name, *rest = re.split("[-.]", label)
        identifier = (
            " ".join([name.upper(), *rest]) + "( only)?( with [^ ]+ exception)?"
        )
        yield Rule(label, f"{_SPDX} {identifier}", EvidenceType.TAG)
        yield Rule(label, identifier, EvidenceType.TAG, after=_EARLIER_OPERANDS)
    yield Rule("unknown", f"{_SPDX} [^ ]+", EvidenceType.TAG)


RULES = (
    *_generate_spdx_rules(),
    *(Rule(*signature, EvidenceType.LEGAL_TEXT) for signature in _LEGAL_TEXTS),
    *(Rule(*signature, EvidenceType.VERSIONED_NAME) for signature in _VERSIONED_NAMES),
    *COMMON_PHRASES,
    *(Rule(*signature, EvidenceType.NAME) for signature in _NAMES),
    *(Rule(*signature, EvidenceType.MENTION) for signature in _MENTIONS),
)
