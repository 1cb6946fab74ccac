"""Signatures of licence notices, in descending order of confidence.

A signature is a regular expression over a text's lower-cased words joined by single spaces, with punctuation removed:
"CC BY-SA 4.0" is normalized to "cc by sa 4 0". It matches whole words only. The word in angle brackets is its keyword,
which every match must contain. Labels are lower-case SPDX identifiers where a notice is specific enough.
"""

import re
from dataclasses import dataclass


@dataclass(frozen=True)
class Signature:
    label: str
    keyword: str
    pattern: str
    confidence: float


def signatures(confidence: float, *rules: tuple[str, str]) -> tuple[Signature, ...]:
    """Build signatures from (label, pattern) pairs. Each pattern must have exactly one keyword in angle brackets."""
    result = []
    for label, pattern in rules:
        keywords = re.findall(r"<([a-z0-9]+)>", pattern)
        if len(keywords) != 1:
            raise ValueError(
                f"a pattern needs exactly one keyword in angle brackets: {pattern}"
            )
        result.append(
            Signature(
                label,
                keywords[0],
                pattern.replace(f"<{keywords[0]}>", keywords[0]),
                confidence,
            )
        )
    return tuple(result)


# Shared regex fragments.
_LICENSE = "licen[sc]e"
_VERSION_PREFIX = "(?:version |ver |v ?)?"
_LICENSED_UNDER = "(?:licen[sc]ed|released|distributed|published|available|provided) under (?:the terms of )?(?:the |an? )?"
_SPDX_TAG = "<spdx> license identifier"
_BY_FSF = "as published by the free software <foundation> (?:either )?"
_OR_LATER = f"(?:of the {_LICENSE} )?or (?:at your option )?(?:any )?(?:later|newer)(?: version)?"
_CC = "creative <commons>"
_CC_URL = "<creativecommons> org licenses"
_CC_VERSION = "(?: [1-4] [05])?(?: international| unported| generic)?"
_NC = "non ?commercial"
_ND = "no ?deriv(?:ative)?s"
_SA = "share ?alike"

# Machine-readable declarations.
_SPDX_SIGNATURES = signatures(
    0.99,
    ("agpl-3.0-or-later", f"{_SPDX_TAG} agpl 3 0 or later"),
    ("agpl-3.0", f"{_SPDX_TAG} agpl 3 0(?: only)?"),
    ("apache-1.1", f"{_SPDX_TAG} apache 1 1"),
    ("apache-2.0", f"{_SPDX_TAG} apache 2 0"),
    ("artistic-2.0", f"{_SPDX_TAG} artistic 2 0"),
    ("0bsd", f"{_SPDX_TAG} 0bsd"),
    ("bsd-2-clause", f"{_SPDX_TAG} bsd 2 clause"),
    ("bsd-3-clause", f"{_SPDX_TAG} bsd 3 clause"),
    ("bsd-4-clause", f"{_SPDX_TAG} bsd 4 clause"),
    ("bsl-1.0", f"{_SPDX_TAG} bsl 1 0"),
    ("busl-1.1", f"{_SPDX_TAG} busl 1 1"),
    ("cc0-1.0", f"{_SPDX_TAG} cc0 1 0"),
    ("cddl", f"{_SPDX_TAG} cddl 1 [01]"),
    ("epl-1.0", f"{_SPDX_TAG} epl 1 0"),
    ("epl-2.0", f"{_SPDX_TAG} epl 2 0"),
    ("eupl", f"{_SPDX_TAG} eupl 1 [012]"),
    ("gpl-2.0-or-later", f"{_SPDX_TAG} gpl 2 0 or later"),
    ("gpl-2.0", f"{_SPDX_TAG} gpl 2 0(?: only)?"),
    ("gpl-3.0-or-later", f"{_SPDX_TAG} gpl 3 0 or later"),
    ("gpl-3.0", f"{_SPDX_TAG} gpl 3 0(?: only)?"),
    ("isc", f"{_SPDX_TAG} isc"),
    ("lgpl-2.1-or-later", f"{_SPDX_TAG} lgpl 2 1 or later"),
    ("lgpl-2.1", f"{_SPDX_TAG} lgpl 2 1(?: only)?"),
    ("lgpl-3.0-or-later", f"{_SPDX_TAG} lgpl 3 0 or later"),
    ("lgpl-3.0", f"{_SPDX_TAG} lgpl 3 0(?: only)?"),
    ("mit-0", f"{_SPDX_TAG} mit 0"),
    ("mit", f"{_SPDX_TAG} mit"),
    ("mpl-1.1", f"{_SPDX_TAG} mpl 1 1"),
    ("mpl-2.0", f"{_SPDX_TAG} mpl 2 0"),
    ("ofl-1.1", f"{_SPDX_TAG} ofl 1 1"),
    ("unlicense", f"{_SPDX_TAG} unlicense"),
    ("zlib", f"{_SPDX_TAG} zlib"),
)

# Sentences from the licences themselves.
_TEXT_SIGNATURES = signatures(
    0.97,
    (
        "agpl-3.0",
        "specifically designed to ensure <cooperation> with the community in the case of network server",
    ),
    ("apache-2.0", "terms and conditions for use <reproduction> and distribution"),
    (
        "apache-2.0",
        "worldwide non exclusive no charge royalty free <irrevocable> (?:copyright|patent) license",
    ),
    ("artistic", "copyright holder maintains some <semblance> of artistic control"),
    ("beerware", "you think this stuff is worth it you can buy me a <beer> in return"),
    (
        "bsd-4-clause",
        "all <advertising> materials mentioning features or use of this software must display",
    ),
    (
        "bsd-3-clause",
        "neither the names? of (?:[^ ]+ ){1,16}?may be used to <endorse> or promote products",
    ),
    (
        "bsd",
        "<redistribution> and use in source and binary forms with or without modification are permitted",
    ),
    (
        "bsl-1.0",
        "permission is <hereby> granted free of charge to any person or organization obtaining a copy",
    ),
    (
        "cc0-1.0",
        "ha(?:s|ve) <waived> all copyright and related or neighbou?ring rights",
    ),
    (
        "epl",
        "the accompanying program is provided under the terms of this <eclipse> public license",
    ),
    (
        "gfdl",
        "with no <invariant> sections no front cover texts and no back cover texts",
    ),
    (
        "gpl-2.0",
        "the <licenses> for most software are designed to take away your freedom to share and change it",
    ),
    (
        "gpl-3.0",
        "the gnu general public license is a free <copyleft> license for software and other kinds of works",
    ),
    (
        "isc",
        "for any purpose with or without fee is <hereby> granted provided that the above copyright notice",
    ),
    (
        "0bsd",
        "for any purpose with or without fee is <hereby> granted the software is provided as is",
    ),
    ("json", "the software shall be used for good not <evil>"),
    (
        "mit",
        "permission is <hereby> granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "this permission notice shall be included in all copies or substantial <portions> of the software",
    ),
    ("mpl-2.0", "if a copy of the <mpl> was not distributed with this file"),
    (
        "ms-pl",
        "this license <governs> use of the accompanying software if you use the software you accept",
    ),
    ("ofl-1.1", "stimulate worldwide development of <collaborative> font projects"),
    ("openssl", "this product includes software developed by the <openssl> project"),
    (
        "postgresql",
        "for any purpose without fee and without a written agreement is <hereby> granted",
    ),
    (
        "unlicense",
        "this is free and <unencumbered> software released into the public domain",
    ),
    ("zlib", "the origin of this software must not be <misrepresented>"),
)

# URLs at which the licences are published.
_URL_SIGNATURES = signatures(
    0.95,
    ("agpl-3.0", "<gnu> org licenses agpl(?: 3 0)?"),
    ("apache-2.0", "<apache> org licenses license 2 0"),
    ("bsd-2-clause", "<opensource> org licenses? bsd 2 clause"),
    ("bsd-3-clause", "<opensource> org licenses? bsd 3 clause"),
    ("bsl-1.0", "<boost> org license 1 0"),
    ("cc-by-nc-nd", f"{_CC_URL} by (?:nc nd|nd nc){_CC_VERSION}"),
    ("cc-by-nc-sa", f"{_CC_URL} by nc sa{_CC_VERSION}"),
    ("cc-by-nc", f"{_CC_URL} by nc{_CC_VERSION}"),
    ("cc-by-nd", f"{_CC_URL} by nd{_CC_VERSION}"),
    ("cc-by-sa", f"{_CC_URL} by sa{_CC_VERSION}"),
    ("cc-by", f"{_CC_URL} by{_CC_VERSION}"),
    ("cc0-1.0", "<creativecommons> org publicdomain zero(?: 1 0)?"),
    ("public-domain", "<creativecommons> org publicdomain mark(?: 1 0)?"),
    ("epl-1.0", "<eclipse> org legal epl v10"),
    ("epl-2.0", "<eclipse> org legal epl (?:2 0|v20)"),
    ("gfdl", "<gnu> org (?:licenses|copyleft) fdl"),
    ("gpl-2.0", "<gnu> org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "<gnu> org licenses gpl 3 0"),
    ("gpl", "<gnu> org (?:licenses|copyleft) gpl"),
    ("isc", "<opensource> org licenses? isc"),
    ("lgpl-2.1", "<gnu> org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "<gnu> org licenses lgpl 3 0"),
    ("lgpl", "<gnu> org (?:licenses lgpl|copyleft lesser)"),
    ("lppl", "latex project org <lppl>"),
    ("mit", "<opensource> org licenses? mit(?: license)?"),
    ("mpl-2.0", "<mozilla> org (?:en us )?mpl 2 0"),
    ("odbl-1.0", "<opendatacommons> org licenses odbl"),
    ("odc-by-1.0", "<opendatacommons> org licenses by"),
    ("pddl-1.0", "<opendatacommons> org licenses pddl"),
    ("ofl-1.1", "scripts sil org <ofl>"),
    ("ogl-uk", "<nationalarchives> gov uk doc open government licence"),
    ("unlicense", "<unlicense> org"),
)

# Names with a version or variant.
_VERSION_SIGNATURES = signatures(
    0.9,
    (
        "agpl-3.0-or-later",
        f"gnu affero general public {_LICENSE} {_BY_FSF}{_VERSION_PREFIX}3 {_OR_LATER}",
    ),
    (
        "agpl-3.0-or-later",
        f"(?:gnu )?<affero> general public {_LICENSE} {_VERSION_PREFIX}3(?: 0)? {_OR_LATER}",
    ),
    (
        "agpl-3.0",
        f"(?:gnu )?<affero> general public {_LICENSE} {_VERSION_PREFIX}3(?: 0)?",
    ),
    ("agpl-3.0", f"(?:gnu )?<agpl> {_VERSION_PREFIX}3(?: 0)?"),
    ("agpl-3.0", "(?:gnu )?<agplv3>"),
    (
        "lgpl-2.1-or-later",
        f"gnu lesser general public {_LICENSE} {_BY_FSF}{_VERSION_PREFIX}2 1 {_OR_LATER}",
    ),
    (
        "lgpl-3.0-or-later",
        f"gnu lesser general public {_LICENSE} {_BY_FSF}{_VERSION_PREFIX}3 {_OR_LATER}",
    ),
    ("lgpl-2.0", f"<gnu> library general public {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("lgpl-2.1", f"(?:gnu )?<lesser> general public {_LICENSE} {_VERSION_PREFIX}2 1"),
    (
        "lgpl-3.0",
        f"(?:gnu )?<lesser> general public {_LICENSE} {_VERSION_PREFIX}3(?: 0)?",
    ),
    ("lgpl-2.1", f"(?:gnu )?<lgpl> {_VERSION_PREFIX}2 1"),
    ("lgpl-3.0", f"(?:gnu )?<lgpl> {_VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-2.1", "(?:gnu )?<lgplv2> 1"),
    ("lgpl-3.0", "(?:gnu )?<lgplv3>"),
    (
        "gpl-2.0-or-later",
        f"gnu general public {_LICENSE} {_BY_FSF}{_VERSION_PREFIX}2 {_OR_LATER}",
    ),
    (
        "gpl-3.0-or-later",
        f"gnu general public {_LICENSE} {_BY_FSF}{_VERSION_PREFIX}3 {_OR_LATER}",
    ),
    (
        "gpl-2.0-or-later",
        f"<gnu> general public {_LICENSE} {_VERSION_PREFIX}2(?: 0)? {_OR_LATER}",
    ),
    (
        "gpl-3.0-or-later",
        f"<gnu> general public {_LICENSE} {_VERSION_PREFIX}3(?: 0)? {_OR_LATER}",
    ),
    ("gpl-2.0", f"gnu general public {_LICENSE} {_BY_FSF}{_VERSION_PREFIX}2"),
    ("gpl-3.0", f"gnu general public {_LICENSE} {_BY_FSF}{_VERSION_PREFIX}3"),
    ("gpl-1.0", f"<gnu> general public {_LICENSE} version 1(?: 0)?"),
    ("gpl-2.0", f"<gnu> general public {_LICENSE} (?:gpl )?{_VERSION_PREFIX}2(?: 0)?"),
    ("gpl-3.0", f"<gnu> general public {_LICENSE} (?:gpl )?{_VERSION_PREFIX}3(?: 0)?"),
    ("gpl-2.0-or-later", f"(?:gnu )?<gpl> {_VERSION_PREFIX}2(?: 0)? {_OR_LATER}"),
    ("gpl-3.0-or-later", f"(?:gnu )?<gpl> {_VERSION_PREFIX}3(?: 0)? {_OR_LATER}"),
    ("gpl-2.0", f"(?:gnu )?<gpl> {_VERSION_PREFIX}2(?: 0)?"),
    ("gpl-3.0", f"(?:gnu )?<gpl> {_VERSION_PREFIX}3(?: 0)?"),
    ("gpl-2.0-or-later", f"(?:gnu )?<gplv2> {_OR_LATER}"),
    ("gpl-3.0-or-later", f"(?:gnu )?<gplv3> {_OR_LATER}"),
    ("gpl-2.0", "(?:gnu )?<gplv2>"),
    ("gpl-3.0", "(?:gnu )?<gplv3>"),
    ("gfdl-1.2", f"<gnu> free documentation {_LICENSE} {_VERSION_PREFIX}1 2"),
    ("gfdl-1.3", f"<gnu> free documentation {_LICENSE} {_VERSION_PREFIX}1 3"),
    ("afl-3.0", f"<academic> free {_LICENSE} (?:afl )?{_VERSION_PREFIX}3 0"),
    ("apache-1.1", f"<apache> (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    ("apache-2.0", f"<apache> (?:software )?{_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("apache-2.0", f"<apache> {_VERSION_PREFIX}2(?: 0)? {_LICENSE}d?"),
    ("apache-2.0", f"{_LICENSED_UNDER}<apache> {_VERSION_PREFIX}2(?: 0)?"),
    ("artistic-1.0", f"<artistic> {_LICENSE} {_VERSION_PREFIX}1 0"),
    ("artistic-2.0", f"<artistic> {_LICENSE} {_VERSION_PREFIX}2 0"),
    ("0bsd", "(?:zero|0) clause <bsd>"),
    ("bsd-2-clause", f"<bsd> (?:2|two) clause(?: simplified)?(?: {_LICENSE})?"),
    ("bsd-2-clause", f"(?:(?:2|two) clause|simplified) <bsd>(?: {_LICENSE})?"),
    ("bsd-2-clause", f"<freebsd> {_LICENSE}"),
    ("bsd-3-clause", f"<bsd> (?:3|three) clause(?: new or revised)?(?: {_LICENSE})?"),
    ("bsd-3-clause", f"(?:(?:3|three) clause|new|modified|revised) <bsd> {_LICENSE}"),
    ("bsd-4-clause", f"<bsd> (?:4|four) clause(?: {_LICENSE})?"),
    ("bsd-4-clause", f"(?:(?:4|four) clause|original) <bsd> {_LICENSE}"),
    ("bsl-1.0", f"<boost> software {_LICENSE}(?: {_VERSION_PREFIX}1 0)?"),
    ("busl-1.1", f"<business> source {_LICENSE}(?: {_VERSION_PREFIX}1 1)?"),
    ("cc-by-nc-nd", f"{_CC} attribution {_NC} {_ND}{_CC_VERSION}"),
    ("cc-by-nc-sa", f"{_CC} attribution {_NC} {_SA}{_CC_VERSION}"),
    ("cc-by-nc", f"{_CC} attribution {_NC}{_CC_VERSION}"),
    ("cc-by-nd", f"{_CC} attribution {_ND}{_CC_VERSION}"),
    ("cc-by-sa", f"{_CC} attribution {_SA}{_CC_VERSION}"),
    ("cc-by", f"{_CC} attribution{_CC_VERSION}"),
    ("cc-by-nc-nd", f"<cc> by nc nd{_CC_VERSION}"),
    ("cc-by-nc-sa", f"<cc> by nc sa{_CC_VERSION}"),
    ("cc-by-nc", f"<cc> by nc{_CC_VERSION}"),
    ("cc-by-nd", f"<cc> by nd{_CC_VERSION}"),
    ("cc-by-sa", f"<cc> by sa{_CC_VERSION}"),
    ("cc-by", "<cc> by [1-4] [05]"),
    ("cc-by-nc", f"{_CC} namensnennung nicht ?kommerziell"),
    ("cc-by-sa", f"{_CC} namensnennung weitergabe unter gleichen bedingungen"),
    ("cc-by", f"{_CC} namensnennung"),
    (
        "cc-by-nc",
        f"{_CC} (?:attribution|paternité) pas d(?: |’)utilisation commerciale",
    ),
    ("cc-by-sa", f"{_CC} (?:attribution|paternité) partage dans les mêmes conditions"),
    ("cc-by-nc", f"{_CC} (?:atribución|reconocimiento) no ?comercial"),
    ("cc-by-sa", f"{_CC} (?:atribución|reconocimiento) compartir ?igual"),
    ("cc-by", f"{_CC} (?:atribución|reconocimiento|paternité)"),
    ("cc0-1.0", f"{_CC} (?:zero|cc0)(?: {_VERSION_PREFIX}1 0)?(?: universal)?"),
    ("cc0-1.0", f"<cc0> (?:1 0(?: universal)?|{_LICENSE}|public domain dedication)"),
    (
        "cdla-permissive",
        f"community data license agreement <permissive>(?: {_VERSION_PREFIX}[12] 0)?",
    ),
    (
        "cdla-sharing",
        f"community data license <agreement> sharing(?: {_VERSION_PREFIX}1 0)?",
    ),
    ("cecill-b", "<cecill> b"),
    ("cecill-c", "<cecill> c"),
    ("ecl-2.0", f"<educational> community {_LICENSE} {_VERSION_PREFIX}2 0"),
    ("elastic-2.0", f"<elastic> {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("epl-1.0", f"<eclipse> public {_LICENSE} {_VERSION_PREFIX}1 0"),
    ("epl-2.0", f"<eclipse> public {_LICENSE} {_VERSION_PREFIX}2 0"),
    ("eupl-1.1", f"<eupl> {_VERSION_PREFIX}1 1"),
    ("eupl-1.2", f"<eupl> {_VERSION_PREFIX}1 2"),
    ("mit-0", f"<mit> (?:no attribution|0 {_LICENSE})"),
    ("mpl-1.1", f"<mozilla> public {_LICENSE} {_VERSION_PREFIX}1 1"),
    ("mpl-2.0", f"<mozilla> public {_LICENSE} {_VERSION_PREFIX}2 0"),
    ("mpl-1.1", f"<mpl> {_VERSION_PREFIX}1 1"),
    ("mpl-2.0", f"<mpl> {_VERSION_PREFIX}2 0"),
    ("ofl-1.1", f"(?:sil )?open <font> {_LICENSE} {_VERSION_PREFIX}1 1"),
    ("osl-3.0", f"open <software> {_LICENSE} (?:osl )?{_VERSION_PREFIX}3 0"),
    ("zpl-2.1", f"<zope> public {_LICENSE} (?:zpl )?{_VERSION_PREFIX}2 1"),
)

# Statements that a licence applies, or that none does.
_GRANT_SIGNATURES = signatures(
    0.85,
    ("agpl", f"{_LICENSED_UNDER}(?:gnu )?<agpl>"),
    ("apache", f"{_LICENSED_UNDER}<apache> (?:software )?{_LICENSE}"),
    ("bsd", f"{_LICENSED_UNDER}<bsd>(?: style)?(?: {_LICENSE})?"),
    ("bsd", f"governed by a <bsd> style {_LICENSE}"),
    ("cc0-1.0", f"{_LICENSED_UNDER}<cc0>"),
    ("gfdl", f"{_LICENSED_UNDER}<gfdl>"),
    ("gpl", f"{_LICENSED_UNDER}<gnu> general public {_LICENSE}"),
    ("gpl", f"{_LICENSED_UNDER}(?:gnu )?<gpl>"),
    ("isc", f"{_LICENSED_UNDER}<isc>(?: {_LICENSE})?"),
    ("lgpl", f"{_LICENSED_UNDER}(?:gnu )?<lgpl>"),
    ("mit", f"{_LICENSED_UNDER}<mit>(?: x11)?(?: {_LICENSE})?"),
    ("mit", f"governed by an? <mit> style {_LICENSE}"),
    ("mpl", f"{_LICENSED_UNDER}<mpl>"),
    ("odbl-1.0", f"{_LICENSED_UNDER}<odbl>"),
    ("perl", "under the same terms as <perl>(?: 5)? itself"),
    ("unlicense", f"{_LICENSED_UNDER}<unlicense>"),
    (
        "public-domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public <domain>",
    ),
    (
        "public-domain",
        "this (?:work|file|text|code|image|software) is in the public <domain>",
    ),
    (
        "public-domain",
        "work of the (?:united states|u s) government (?:and )?is not subject to <copyright>",
    ),
    ("public-domain", "(?:dieses werk|dieser text) ist <gemeinfrei>"),
    (
        "proprietary",
        "no part of this (?:publication|book|document|work) may be <reproduced>",
    ),
    (
        "proprietary",
        "may not be (?:[^ ]+ ){1,12}?without (?:the )?(?:express |prior )+written <permission>",
    ),
    (
        "proprietary",
        "unauthori[sz]ed (?:copying|reproduction) (?:[^ ]+ ){0,8}?is (?:strictly )?<prohibited>",
    ),
    ("proprietary", "<proprietary> and confidential"),
    ("proprietary", "confidential and <proprietary> information"),
    (
        "non-commercial",
        "for (?:personal (?:and )?)?non <commercial> (?:use|purposes) only",
    ),
    (
        "non-commercial",
        "for (?:personal (?:and )?)?<noncommercial> (?:use|purposes) only",
    ),
    ("non-commercial", "not for <commercial> use"),
    (
        "research-only",
        "for (?:academic )?<research> (?:and educational )?(?:use|purposes) only",
    ),
    (
        "no-ai-training",
        "(?:may|must) not be used to <train> (?:ai|artificial intelligence|machine learning)",
    ),
    (
        "no-ai-training",
        "reserved including (?:those|rights) for text and data <mining>",
    ),
)

# Bare licence names, which may be only a mention rather than a grant.
_NAME_SIGNATURES = signatures(
    0.6,
    ("afl", f"<academic> free {_LICENSE}"),
    ("agpl", f"(?:gnu )?<affero> (?:general public {_LICENSE}|gpl)"),
    ("apache", f"<apache> (?:software )?{_LICENSE}d?"),
    ("apsl", f"<apple> public source {_LICENSE}"),
    ("artistic", f"<perl> artistic {_LICENSE}"),
    ("beerware", f"<beer> ware {_LICENSE}"),
    ("blueoak-1.0.0", f"blue <oak> model {_LICENSE}"),
    ("bsd", f"<bsd> (?:style )?{_LICENSE}d?"),
    ("cddl", f"common development and <distribution> {_LICENSE}"),
    ("cecill", f"{_LICENSE} <cecill>"),
    ("cpl-1.0", f"<common> public {_LICENSE}"),
    ("creative-commons", f"{_CC} (?:{_LICENSE}|lizenz)"),
    ("creative-commons", f"(?:licence|licencia|licenza) {_CC}"),
    ("dl-de", "<datenlizenz> deutschland"),
    ("edl-1.0", f"<eclipse> distribution {_LICENSE}"),
    ("epl", f"<eclipse> public {_LICENSE}"),
    ("etalab", "licence <ouverte>"),
    ("eula", f"end user {_LICENSE} <agreement>"),
    ("eupl", f"<european> union public {_LICENSE}"),
    ("fal", f"free <art> {_LICENSE}"),
    ("fal", "licence art <libre>"),
    ("gfdl", f"<gnu> (?:free documentation {_LICENSE}|fdl)"),
    ("gpl", f"<gnu> (?:(?:general )?public {_LICENSE}|gpl)"),
    ("gpl", f"<gpl> {_LICENSE}d?"),
    ("gpl", "licence publique générale <gnu>"),
    ("gpl", "licencia pública general (?:de )?<gnu>"),
    ("gutenberg", f"project <gutenberg> (?:tm )?{_LICENSE}"),
    ("ipl-1.0", f"<ibm> public {_LICENSE}"),
    ("isc", f"<isc> {_LICENSE}d?"),
    ("lgpl", f"<gnu> (?:(?:lesser|library) (?:general )?public {_LICENSE}|lgpl)"),
    ("lgpl", f"<lgpl> {_LICENSE}d?"),
    ("lppl", f"<latex> project public {_LICENSE}"),
    ("mit", f"<mit> (?:x11 |style )?{_LICENSE}d?"),
    ("mit", f"<expat> {_LICENSE}"),
    ("mpl", f"<mozilla> public {_LICENSE}"),
    ("ms-pl", f"<microsoft> public {_LICENSE}"),
    ("ms-rl", f"microsoft <reciprocal> {_LICENSE}"),
    ("mulanpsl", f"<mulan> (?:psl|permissive software {_LICENSE})"),
    ("ncsa", f"<ncsa> open source {_LICENSE}"),
    ("odbl-1.0", f"open <database> {_LICENSE}"),
    ("odc-by-1.0", f"open data <commons> attribution {_LICENSE}"),
    ("ofl", f"(?:sil )?open <font> {_LICENSE}"),
    ("ogl", f"open <government> {_LICENSE}"),
    ("oldap", f"<openldap> public {_LICENSE}"),
    ("openrail", f"<openrail>(?: m)? {_LICENSE}"),
    ("openssl", f"<openssl> {_LICENSE}"),
    ("pddl-1.0", f"public domain <dedication> and {_LICENSE}"),
    ("php", f"<php> {_LICENSE}"),
    (
        "polyform",
        f"<polyform> (?:noncommercial|shield|strict|perimeter|small business) {_LICENSE}",
    ),
    ("postgresql", f"<postgresql> {_LICENSE}"),
    ("psf", f"<python> software foundation {_LICENSE}"),
    ("ruby", f"<ruby> (?:s )?{_LICENSE}"),
    ("sspl", f"<server> side public {_LICENSE}"),
    ("unicode", f"<unicode> (?:inc )?{_LICENSE}(?: agreement)?"),
    ("upl-1.0", f"universal <permissive> {_LICENSE}"),
    (
        "w3c",
        f"<w3c> (?:software|document|software and document) (?:notice and )?{_LICENSE}",
    ),
    ("wtfpl", "<wtfpl>"),
    ("zlib", f"<zlib> (?:libpng )?{_LICENSE}"),
    ("all-rights-reserved", "all rights (?:are )?<reserved>"),
    ("all-rights-reserved", "alle rechte <vorbehalten>"),
    ("all-rights-reserved", "alle rechten <voorbehouden>"),
    ("all-rights-reserved", "todos (?:los derechos|os direitos) <reservados>"),
    ("all-rights-reserved", "tous <droits> r(?:é|e)serv(?:é|e)s"),
    ("all-rights-reserved", "tutti i diritti (?:sono )?<riservati>"),
)

# Copyright notices that specify no licence terms.
_COPYRIGHT_SIGNATURES = signatures(
    0.3,
    ("copyright", "<copyright> (?:c |© ?)?(?:19|20)[0-9]{2}"),
    ("copyright", "(?:protected by|subject to) <copyright>"),
    ("copyright", "<urheberrechtlich> geschützt"),
)

SIGNATURES = (
    _SPDX_SIGNATURES
    + _TEXT_SIGNATURES
    + _URL_SIGNATURES
    + _VERSION_SIGNATURES
    + _GRANT_SIGNATURES
    + _NAME_SIGNATURES
    + _COPYRIGHT_SIGNATURES
)
