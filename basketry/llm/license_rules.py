"""Signature rules of the license scan.

Patterns match words: text in lower case, where every run of other ASCII
characters than letters and digits is one space.  ``Apache-2.0`` reads ``apache 2 0``.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    """A pattern, tried only on texts that hold ``keyword``, a word that every match has.

    A lower ``rank`` wins where two detections overlap by containment.  ``weight``
    is the probability that a match declares the license.
    """

    rank: int
    label: str
    keyword: str
    pattern: str
    weight: float


#: Phrases that always count: label, keyword, phrase.
PHRASES = [
    ("mit", "license", "under the mit license"),
    ("apache-2", "apache", "apache license version 2"),
    ("cc-by-nc", "nc", "cc by nc"),
]

#: Sentences that only the text or header of one license family has: label, keyword, pattern.
NOTICES = [
    ("mit", "hereby", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("isc", "hereby", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "endorse", r"neither the name of (?:\S+ ){1,12}nor the names of its contributors may be used to endorse or promote"),
    ("bsd-4-clause", "advertising", r"all advertising materials mentioning features or use of this software must display"),
    ("apache-2", "apache", r"you may not use this file except in compliance with the license(?: \S+){0,12} apache org licenses license 2 0"),
    ("gpl", "gnu", r"redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "gnu", r"redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license"),
    ("agpl", "gnu", r"redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("mpl-2.0", "mozilla", r"subject to the terms of the mozilla public license v(?:ersion)? 2 0"),
    ("epl-1.0", "eclipse", r"made available under the terms of the eclipse public license v1 0"),
    ("epl-2.0", "eclipse", r"made available under the terms of the eclipse public license v? ?2 0"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("wtfpl", "fuck", r"you just do what the fuck you want to"),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented"),
    ("bsl-1.0", "boost", r"distributed under the boost software license version 1 0"),
    ("cc0-1.0", "waived", r"has waived all copyright and related (?:or|and) neighboring rights"),
    ("postgresql", "hereby", r"without fee and without a written agreement is hereby granted"),
    ("ofl-1.1", "font", r"this font software is licensed under the sil open font license"),
    ("proprietary", "confidential", r"(?:confidential and proprietary|proprietary and confidential)"),
    ("proprietary", "unauthorized", r"unauthorized (?:copying|reproduction|distribution|use) of (?:this|these) \S+(?: \S+){0,8} (?:is|are) strictly prohibited"),
    ("all-rights-reserved", "rights", r"all rights reserved"),
    ("public-domain", "domain", r"(?:released into|placed in|dedicated to|is in) the public domain"),
    ("non-commercial", "commercial", r"for (?:personal and )?non commercial (?:use|purposes) only"),
    ("no-derivatives", "derivative", r"no derivative works (?:are |may be )?(?:allowed|permitted|distributed)"),
]

#: Licenses by name: label, short identifier in words (empty without one), keyword, pattern of the name.
NAMES = [
    ("mit", "mit", "license", r"mit license"),
    ("mit", "", "licence", r"mit licence"),
    ("mit", "", "expat", r"expat licen[cs]e"),
    ("mit-0", "mit 0", "attribution", r"mit no attribution(?: licen[cs]e)?"),
    ("apache-1.1", "apache 1 1", "apache", r"apache(?: software)? licen[cs]e(?: version| v)? 1 1"),
    ("apache-2", "apache 2 0", "apache", r"apache(?: software)?(?: licen[cs]e)?(?: version| v)? v?2(?: 0)?(?: licen[cs]e)?"),
    ("bsd-2-clause", "bsd 2 clause", "bsd", r"(?:simplified bsd|bsd 2 clause|2 clause bsd|two clause bsd)(?: licen[cs]e)?"),
    ("bsd-3-clause", "bsd 3 clause", "bsd", r"(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd|three clause bsd)(?: licen[cs]e)?"),
    ("bsd-4-clause", "bsd 4 clause", "bsd", r"(?:original bsd|bsd 4 clause|4 clause bsd|four clause bsd)(?: licen[cs]e)?"),
    ("0bsd", "0bsd", "bsd", r"(?:zero clause bsd|bsd zero clause|0 clause bsd)(?: licen[cs]e)?"),
    ("bsd", "bsd", "bsd", r"bsd(?: style)? licen[cs]e"),
    ("gpl-1.0", "gpl 1 0(?: only| or later)?", "gpl", r"gpl(?: version)? v?1(?: 0)?"),
    ("gpl-2.0", "gpl 2 0(?: only| or later)?", "gpl", r"gpl(?: version)? v?2(?: 0)?(?: licen[cs]e)?"),
    ("gpl-3.0", "gpl 3 0(?: only| or later)?", "gpl", r"gpl(?: version)? v?3(?: 0)?(?: licen[cs]e)?"),
    ("gpl-2.0", "", "gplv2", r"gplv2"),
    ("gpl-3.0", "", "gplv3", r"gplv3"),
    ("lgpl-2.1", "", "lgplv2", r"lgplv2 1"),
    ("lgpl-3.0", "", "lgplv3", r"lgplv3"),
    ("agpl-3.0", "", "agplv3", r"agplv3"),
    ("gpl-2.0", "", "gnu", r"gnu general public licen[cs]e(?: version| v)? v?2(?: 0)?"),
    ("gpl-3.0", "", "gnu", r"gnu general public licen[cs]e(?: version| v)? v?3(?: 0)?"),
    ("gpl", "", "gnu", r"gnu (?:general public licen[cs]e|gpl)"),
    ("lgpl-2.1", "lgpl 2 1(?: only| or later)?", "lgpl", r"lgpl(?: version)? v?2 1(?: licen[cs]e)?"),
    ("lgpl-3.0", "lgpl 3 0(?: only| or later)?", "lgpl", r"lgpl(?: version)? v?3(?: 0)?(?: licen[cs]e)?"),
    ("lgpl", "", "gnu", r"gnu (?:(?:lesser|library) general public licen[cs]e|lgpl)"),
    ("agpl-3.0", "agpl 3 0(?: only| or later)?", "agpl", r"agpl(?: version)? v?3(?: 0)?(?: licen[cs]e)?"),
    ("agpl", "", "affero", r"(?:gnu )?affero general public licen[cs]e"),
    ("gfdl", "gfdl 1 [123](?: only| or later)?", "documentation", r"gnu free documentation licen[cs]e"),
    ("mpl-1.1", "mpl 1 1", "mozilla", r"mozilla public licen[cs]e(?: version| v)? v?1 1"),
    ("mpl-2.0", "mpl 2 0", "mozilla", r"mozilla public licen[cs]e(?: version| v)?(?: v?2 0)?"),
    ("epl-1.0", "epl 1 0", "eclipse", r"eclipse public licen[cs]e(?: version)? v?1 0"),
    ("epl-2.0", "epl 2 0", "eclipse", r"eclipse public licen[cs]e(?: version| v)?(?: v?2 0)?"),
    ("edl-1.0", "edl 1 0", "eclipse", r"eclipse distribution licen[cs]e"),
    ("cddl-1.0", "cddl 1 [01]", "cddl", r"cddl(?: licen[cs]e)?"),
    ("cddl-1.0", "", "development", r"common development and distribution licen[cs]e"),
    ("cpl-1.0", "cpl 1 0", "common", r"common public licen[cs]e"),
    ("ipl-1.0", "ipl 1 0", "ibm", r"ibm public licen[cs]e"),
    ("eupl-1.2", "eupl 1 [12]", "european", r"european union public licen[cs]e"),
    ("cecill", "cecill (?:2 [01]|b|c)", "cecill", r"cecill(?: [bc])? licen[cs]e"),
    ("artistic-1.0", "artistic 1 0(?: perl)?", "artistic", r"artistic licen[cs]e 1 0"),
    ("artistic-2.0", "artistic 2 0", "artistic", r"artistic licen[cs]e(?: 2 0)?"),
    ("isc", "isc", "isc", r"isc licen[cs]e"),
    ("zlib", "zlib", "zlib", r"zlib(?: libpng)? licen[cs]e"),
    ("libpng", "libpng(?: 2 0)?", "libpng", r"libpng licen[cs]e"),
    ("bsl-1.0", "bsl 1 0", "boost", r"boost software licen[cs]e"),
    ("busl-1.1", "busl 1 1", "business", r"business source licen[cs]e(?: 1 1)?"),
    ("sspl-1.0", "sspl 1 0", "server", r"server side public licen[cs]e"),
    ("elastic-2.0", "elastic 2 0", "elastic", r"elastic licen[cs]e(?: 2 0)?"),
    ("unlicense", "unlicense", "unlicense", r"the unlicense"),
    ("wtfpl", "wtfpl", "wtfpl", r"wtfpl(?: licen[cs]e)?"),
    ("beerware", "beerware", "beerware", r"beerware(?: licen[cs]e)?"),
    ("python-2.0", "python 2 0", "python", r"python(?: software foundation)? licen[cs]e"),
    ("php-3.01", "php 3 01?", "php", r"php licen[cs]e"),
    ("ruby", "ruby", "ruby", r"ruby licen[cs]e"),
    ("perl", "", "perl", r"same terms as perl(?: itself)?"),
    ("openssl", "openssl", "openssl", r"openssl licen[cs]e"),
    ("postgresql", "postgresql", "postgresql", r"postgresql licen[cs]e"),
    ("ncsa", "ncsa", "ncsa", r"(?:university of illinois )?ncsa(?: open source)? licen[cs]e"),
    ("ms-pl", "ms pl", "microsoft", r"microsoft public licen[cs]e"),
    ("ms-rl", "ms rl", "microsoft", r"microsoft reciprocal licen[cs]e"),
    ("afl-3.0", "afl 3 0", "academic", r"academic free licen[cs]e"),
    ("osl-3.0", "osl 3 0", "open", r"open software licen[cs]e"),
    ("ecl-2.0", "ecl 2 0", "educational", r"educational community licen[cs]e"),
    ("upl-1.0", "upl 1 0", "universal", r"universal permissive licen[cs]e"),
    ("mulanpsl-2.0", "mulanpsl 2 0", "mulan", r"mulan permissive software licen[cs]e"),
    ("vim", "vim", "vim", r"vim licen[cs]e"),
    ("x11", "x11", "x11", r"x11 licen[cs]e"),
    ("w3c", "w3c", "w3c", r"w3c software (?:notice and )?licen[cs]e"),
    ("curl", "curl", "curl", r"curl licen[cs]e"),
    ("icu", "icu", "icu", r"icu licen[cs]e"),
    ("unicode", "unicode (?:3 0|dfs 2016)", "unicode", r"unicode(?: data files)? licen[cs]e"),
    ("ofl-1.1", "ofl 1 1", "font", r"(?:sil )?open font licen[cs]e(?: 1 1)?"),
    ("lppl", "lppl 1 3c?", "latex", r"latex project public licen[cs]e"),
    ("qpl-1.0", "qpl 1 0", "q", r"q public licen[cs]e"),
    ("sleepycat", "sleepycat", "sleepycat", r"sleepycat licen[cs]e"),
    ("json", "json", "json", r"json licen[cs]e"),
    ("bittorrent", "bittorrent 1 [01]", "bittorrent", r"bittorrent open source licen[cs]e"),
    ("odbl-1.0", "odbl 1 0", "database", r"open (?:data commons open )?database licen[cs]e"),
    ("odc-by-1.0", "odc by 1 0", "attribution", r"open data commons attribution licen[cs]e"),
    ("pddl-1.0", "pddl 1 0", "dedication", r"public domain dedication and licen[cs]e"),
    ("cc0-1.0", "cc0 1 0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc-by", "cc by [1-4] [05]", "cc", r"cc by(?: [1-4] [05])?(?: licen[cs]e)?"),
    ("cc-by-sa", "cc by sa [1-4] [05]", "cc", r"cc by sa(?: [1-4] [05])?(?: licen[cs]e)?"),
    ("cc-by-nd", "cc by nd [1-4] [05]", "cc", r"cc by nd(?: [1-4] [05])?(?: licen[cs]e)?"),
    ("cc-by-nc", "", "cc", r"cc by nc(?: [1-4] [05])?(?: licen[cs]e)?"),
    ("cc-by-nc-sa", "cc by nc sa [1-4] [05]", "cc", r"cc by nc sa(?: [1-4] [05])?(?: licen[cs]e)?"),
    ("cc-by-nc-nd", "cc by nc nd [1-4] [05]", "cc", r"cc by nc nd(?: [1-4] [05])?(?: licen[cs]e)?"),
    ("cc-by", "", "creative", r"creative commons attribution(?: [1-4] [05])?(?: international)?(?: licen[cs]e)?"),
    ("cc-by-sa", "", "creative", r"creative commons attribution share ?alike(?: [1-4] [05])?(?: international)?(?: licen[cs]e)?"),
    ("cc-by-nd", "", "creative", r"creative commons attribution no ?deriv(?:ative)?s?(?: [1-4] [05])?(?: international)?(?: licen[cs]e)?"),
    ("cc-by-nc", "cc by nc [1-4] [05]", "creative", r"creative commons attribution non ?commercial(?: [1-4] [05])?(?: international)?(?: licen[cs]e)?"),
    ("cc-by-nc-sa", "", "creative", r"creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?(?: international)?(?: licen[cs]e)?"),
    ("cc-by-nc-nd", "", "creative", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: [1-4] [05])?(?: international)?(?: licen[cs]e)?"),
]

GRANT = r"(?:(?:re)?licen[cs]ed|(?:re)?distributed|released|available|provided|published|shared|covered|governed) (?:under|by) (?:(?:the|an?|this|either|terms|conditions|of) )*"


def rules() -> list[Rule]:
    """All rules, the strongest first: fixed phrases, identifier tags, notices, grants by name, and bare names."""
    found = [Rule(0, label, keyword, phrase, 0.95) for label, keyword, phrase in PHRASES]
    found += [Rule(1, label, "spdx", f"spdx license identifier {tag}", 0.99) for label, tag, _, _ in NAMES if tag]
    found += [Rule(2, label, keyword, pattern, 0.9) for label, keyword, pattern in NOTICES]
    found += [Rule(3, label, keyword, GRANT + f"(?:{name})", 0.9) for label, _, keyword, name in NAMES]
    return found + [Rule(4, label, keyword, name, 0.5) for label, _, keyword, name in NAMES]
