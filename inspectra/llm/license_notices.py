"""Licence notices to compare files with: full texts, titles, usual headers and SPDX lines of each version.

Words in braces name the licence: a text that lacks one of them is no such notice.
A notice that names no version stands for the family, such as ``GPL``.
"""

from __future__ import annotations

from collections.abc import Iterator
from importlib.resources import files

#: Ways to name a licence in one line.
LINES = ("{}", "License: {}", "Licensed under the {}.", "This work is licensed under the {} License.",
         "This project is licensed under the {} License - see the LICENSE file for details.")

#: Names by family, with the versions that fill them.
FAMILIES = {
    "GPL": (("1", "2", "3"), ("{{GNU}} {{General}} Public License", "{{GPL}}")),
    "LGPL": (("2.1", "3"), ("{{GNU}} {{Lesser}} General Public License", "{{LGPL}}")),
    "AGPL": (("3",), ("{{GNU}} {{Affero}} General Public License", "{{AGPL}}")),
    "Apache": (("1.0", "1.1", "2.0"), ("{{Apache}} License", "{{Apache}} Software License")),
    "MPL": (("1.0", "1.1", "2.0"), ("{{Mozilla}} Public License", "{{MPL}}")),
}
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {v} of the License, or (at your option) any later version."""
_GNU_REST = """This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details. You should have
received a copy of the {name} along with this program. If not, see <https://www.gnu.org/licenses/>."""
_GNU_ONLY = "You can redistribute it and/or modify it under the terms of the {name} version {v} as published by the Free Software Foundation."

CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

APACHE = """Licensed under the {Apache} License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""
APACHE_REST = """Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

#: Notices with a wording of their own.
OTHERS = (
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy"),
    ("MIT", "Use of this source code is governed by an {MIT}-style license that can be found in the LICENSE file."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met:"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without"),
    ("BSD-3-Clause", "Use of this source code is governed by a {BSD}-style license."),
    ("BSD-3-Clause", "Use of this source code is governed by a {BSD}-style license that can be found in the LICENSE file."),
    ("Apache-2.0", APACHE), ("Apache-2.0", APACHE_REST), ("Apache-2.0", f"{APACHE} {APACHE_REST}"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the {Mozilla} Public License, v. 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the {Mozilla} Public License, v. 2.0. If a copy of the MPL was "
                "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("MPL-1.1", "The contents of this file are subject to the {Mozilla} Public License Version 1.1 (the \"License\"); you may not "
                "use this file except in compliance with the License. You may obtain a copy of the License at "
                "http://www.mozilla.org/MPL/"),
    ("CC0-1.0", "Dedicated to the public domain under {CC0} 1.0 Universal."),
    ("CC0-1.0", "Creative {Commons} {CC0} 1.0 Universal"),
)


def _named(license: str, names: tuple[str, ...]) -> Iterator[tuple[str, str]]:
    for name in names:
        yield from ((license, line.replace("{}", name)) for line in LINES)


def _spdx(license: str, *identifiers: str) -> Iterator[tuple[str, str]]:
    for one in identifiers or (license,):
        words = " ".join(f"{{{w}}}" for w in one.split("-"))
        yield license, f"SPDX-License-Identifier: {words}"
        yield license, f"License: {words}"


def notices() -> list[tuple[str, str]]:
    """Pairs of a licence's short identifier and the text of one of its notices."""
    found = [(f.name.removesuffix(".txt"), f.read_text("utf-8"))
             for f in sorted(files("inspectra.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name)]
    found += OTHERS
    found += [*_named("MIT", ("{MIT}",)), *_spdx("MIT")]
    for clauses in "23":
        own = f"BSD-{clauses}-Clause"
        found += [*_named(own, (f"{{BSD}} {{{clauses}}}-Clause", f"{{{clauses}}}-Clause {{BSD}}")), *_spdx(own)]
    found += [*_named("BSD", ("{BSD}",)), *_spdx("CC0-1.0"), *_named("CC0-1.0", ("{CC0} 1.0", "{CC0}"))]
    for family, (versions, patterns) in FAMILIES.items():
        names = tuple(p.format() for p in patterns)
        found += _named(family, names)
        for v in versions:
            own = f"{family}-{v if '.' in v else v + '.0'}"
            spelled = {v, v.removesuffix(".0"), own.split("-")[1]}
            found += _named(own, tuple(f"{n}{between}{w}" for n in names for w in sorted(spelled)
                                       for between in (", version ", " v")))
            found += _named(own, tuple(f"{{{family}v{w}}}" for w in sorted(spelled)))
            found += _spdx(own, own, f"{own}-only", f"{own}-or-later")
            if "GPL" in family:
                text = {"name": names[0], "v": v}
                found += [(own, form.format(**text)) for form in (_GNU, f"{_GNU} {_GNU_REST}", _GNU_ONLY)]
    for kind, title in CREATIVE_COMMONS.items():
        code = " ".join(f"{{{w}}}" for w in kind.split("-"))
        spelled = " ".join(f"{{{w}}}" for w in title.split("-"))
        for v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            own = f"CC-{kind}-{v}"
            scope = {"4.0": " International", "3.0": " Unported"}.get(v, "")
            found += _named(own, (f"{{CC}} {code} {v}", f"Creative {{Commons}} {spelled} {v}{scope}"))
            found += [*_spdx(own), (own, f"{spelled} {v}{scope}"), (own, (
                "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions "
                f"of this Creative {{Commons}} {spelled} {v}{scope} Public License (\"Public License\")."))]
    return found
