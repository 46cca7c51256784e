"""Names and notices of common licences by SPDX identifier, and the words by which each differs from its relatives.

GNU licences are named by their version, whether or not later versions are allowed too.
"""

from __future__ import annotations

import math
import re
from typing import NamedTuple


class Marks(NamedTuple):
    """Patterns of a notice in lower-case words: its family, those of its version and variant, and one of its relatives."""

    family: str
    needed: tuple[str, ...]
    barred: str


class Licence(NamedTuple):
    marks: Marks
    notices: list[str]


def _marks(family: str, *needed: str, barred: str = "") -> Marks:
    return Marks(family, needed, barred)


def _version(number: str) -> str:
    """The number behind the name or the word "version"; 2 and 2.0 are the same, 2.1 is another."""
    short = re.escape(number.removesuffix(".0"))
    return rf"(?:version|licen[cs]e|pl|cddl|apache|boost|artistic|cc0|font) ?v? ?{short}(?:\.0)?(?![\d.])"


def _named(*names: str) -> list[str]:
    """The usual sentences around a licence's name."""
    return [text for name in names for text in (
        name, f"Licensed under the {name}.", f"This work is licensed under a {name}.",
        f"This software is released and distributed under the terms of the {name}.",
        f"This project is licensed under the {name} - see the LICENSE file for details.")]


_MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without limitation the "
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so")
_ISC = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
        "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
        "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
        "with the distribution.")
_ENDORSE = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
            "products derived from this software without specific prior written permission.")
_ADVERTISE = ("All advertising materials mentioning features or use of this software must display the following "
              "acknowledgement: This product includes software developed by the organization.")

LICENCES = {
    "MIT": Licence(
        _marks(r"\bmit\b|permission is hereby granted free of charge",
               barred=r"no attribution|\bmit 0\b|person or organization|furnished to do so(?! subject)"),
        [*_named("MIT License"), _MIT + ", subject to the following conditions:"]),
    "MIT-0": Licence(_marks(r"mit no attribution|\bmit 0\b|furnished to do so(?! subject)"),
                     [*_named("MIT No Attribution License", "MIT-0 License"), _MIT + "."]),
    "ISC": Licence(_marks(r"\bisc\b|without fee is hereby granted provided"),
                   [*_named("ISC License"), _ISC + ", provided that the above copyright notice and this permission notice "
                                                   "appear in all copies."]),
    "0BSD": Licence(_marks(r"\b0bsd\b|zero clause bsd|bsd zero clause|without fee is hereby granted(?! provided)"),
                    [*_named("BSD Zero Clause License", "0BSD License"), _ISC + "."]),
    "BSD-2-Clause": Licence(
        _marks(r"(?:bsd|free) (?:2|two) clause|(?:2|two) clause bsd|simplified bsd|redistributions in binary form",
               barred=r"\bendorse\b|advertising materials|(?:3|4) clause"),
        [*_named("BSD 2-Clause License", "Simplified BSD License", "BSD 2-Clause Simplified License"), _BSD]),
    "BSD-3-Clause": Licence(
        _marks(r"bsd (?:3|three) clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd|"
               r"redistributions in binary form.*\bendorse\b", barred=r"advertising materials|\bapache\b"),
        [*_named("BSD 3-Clause License", "New BSD License", "Modified BSD License", "Revised BSD License"),
         f"{_BSD} 3. {_ENDORSE}"]),
    "BSD-4-Clause": Licence(
        _marks(r"bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd|advertising materials mentioning"),
        [*_named("BSD 4-Clause License", "Original BSD License"), f"{_BSD} 3. {_ADVERTISE} 4. {_ENDORSE}"]),
    "Unlicense": Licence(_marks("unlicense|free and unencumbered"),
                         [*_named("Unlicense"), "This is free and unencumbered software released into the public domain."]),
    "Zlib": Licence(_marks(r"\bzlib\b|permission is granted to anyone to use this software for any purpose"),
                    [*_named("zlib License"), "Permission is granted to anyone to use this software for any purpose, "
                     "including commercial applications, and to alter it and redistribute it freely, subject to the "
                     "following restrictions:"]),
    "WTFPL": Licence(_marks("wtfpl|do what the fuck you want to"),
                     _named("WTFPL", "Do What The Fuck You Want To Public License")),
    "PostgreSQL": Licence(_marks("postgresql licen[cs]e"), _named("PostgreSQL License")),
    "CC0-1.0": Licence(_marks(r"\bcc0\b|publicdomain zero", r"\b1\.0\b"),
                       [*_named("CC0 1.0", "CC0 1.0 Universal License", "Creative Commons CC0 1.0 Universal Public Domain Dedication"),
                        "http://creativecommons.org/publicdomain/zero/1.0/"]),
}

#: Identifier, words of the family, full name, short name, versions.
for _id, _family, _name, _short, _versions in [
        ("Apache", r"\bapache\b", "Apache License", "Apache", "1.0 1.1 2.0"),
        ("MPL", r"\bmozilla public\b|\bmpl", "Mozilla Public License", "MPL", "1.0 1.1 2.0"),
        ("EPL", r"\beclipse public\b|\bepl", "Eclipse Public License", "EPL", "1.0 2.0"),
        ("CDDL", r"common development and distribution|\bcddl", "Common Development and Distribution License", "CDDL", "1.0 1.1"),
        ("EUPL", r"european union public|\beupl", "European Union Public Licence", "EUPL", "1.0 1.1 1.2"),
        ("Artistic", r"\bartistic\b", "Artistic License", "Artistic", "1.0 2.0"),
        ("BSL", r"\bboost\b", "Boost Software License", "Boost", "1.0"),
        ("OFL", r"\bopen font\b", "SIL Open Font License", "Open Font", "1.0 1.1"),
        ("AFL", r"\bacademic free\b", "Academic Free License", "Academic Free License", "2.1 3.0"),
        ("OSL", r"\bopen software licen[cs]e\b", "Open Software License", "Open Software License", "2.1 3.0")]:
    for _v in _versions.split():
        LICENCES[f"{_id}-{_v}"] = Licence(_marks(_family, _version(_v)), _named(
            f"{_name}, Version {_v}", f"{_name} {_v}", f"{_short} {_v} License", f"{_short} {_v}"))
LICENCES["Apache-2.0"].notices.extend([
    "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the "
    "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"])
LICENCES["MPL-2.0"].notices.append(
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
    "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.")
LICENCES["EPL-2.0"].notices.append(
    "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which "
    "is available at https://www.eclipse.org/legal/epl-2.0/")

_LESSER, _AFFERO = r"\blesser\b|\blibrary general\b|\blgpl", r"\baffero\b|\bagpl"
for _id, _kind, _needed, _barred, _dates in [
        ("GPL", "", r"general public|\bgpl", f"{_LESSER}|{_AFFERO}",
         {"1.0": "February 1989", "2.0": "June 1991", "3.0": "29 June 2007"}),
        ("LGPL", "Lesser ", _LESSER, _AFFERO, {"2.0": "June 1991", "2.1": "February 1999", "3.0": "29 June 2007"}),
        ("AGPL", "Affero ", _AFFERO, _LESSER, {"3.0": "19 November 2007"})]:
    for _v, _date in _dates.items():
        _name, _n = f"GNU {'Library ' if (_id, _v) == ('LGPL', '2.0') else _kind}General Public License", _v.removesuffix(".0")
        LICENCES[f"{_id}-{_v}"] = Licence(_marks(_needed, _version(_v), barred=_barred), [
            *_named(f"{_name}, version {_n}", f"{_name} v{_v}", f"{_id} {_v}", f"{_id}v{_n}", f"GNU {_id} version {_n}"),
            f"{_name} Version {_n}, {_date}",
            f"This program is free software: you can redistribute it and/or modify it under the terms of the {_name} as "
            f"published by the Free Software Foundation, either version {_n} of the License, or (at your option) any later "
            "version."])

_CC = {"NC": (r"\bnc\b|non ?commercial", "NonCommercial"), "ND": (r"\bnd\b|no ?deriv", "NoDerivatives"),
       "SA": (r"\bsa\b|share ?alike", "ShareAlike")}
for _kinds in ([], ["SA"], ["NC"], ["ND"], ["NC", "SA"], ["NC", "ND"]):
    for _v in "1.0 2.0 2.5 3.0 4.0".split():
        _code, _name = "-".join(["BY", *_kinds]), "-".join(["Attribution", *[_CC[k][1] for k in _kinds]])
        LICENCES[f"CC-{_code}-{_v}"] = Licence(
            _marks(r"\bcc\b|creative ?commons", r"\bby\b|attribution", rf"(?<![\d.]){re.escape(_v)}(?![\d.])",
                   *[_CC[k][0] for k in _kinds], barred="|".join(_CC[k][0] for k in _CC if k not in _kinds)),
            [*_named(f"CC {_code} {_v}", f"Creative Commons {_name} {_v}",
                     f"Creative Commons {_name} {_v} {'International' if _v == '4.0' else 'Unported'} License"),
             f"http://creativecommons.org/licenses/{_code.lower()}/{_v}/"])


def terms_of(notice: str) -> list[str]:
    """Distinct words and numbers of an English notice."""
    return sorted(set(re.split(r"[^a-z0-9.]+|\.(?=[^0-9]|$)", notice.lower())) - {""})


def term_weights() -> dict[str, float]:
    """Inverse document frequency of each term, a licence with all its notices being one document."""
    found = [{t for notice in licence.notices for t in terms_of(notice)} for licence in LICENCES.values()]
    return {t: math.log(1 + len(found) / sum(t in x for x in found)) for t in sorted(set().union(*found))}
