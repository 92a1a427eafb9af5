"""License text templates used to detect a document's license."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A text variant of a license, identified by its SPDX id.

    Words in square brackets distinguish it from similar licenses and are required for a match.
    """

    license: str
    wording: str


# The names used for each license in one-line license statements.
_LICENSE_NAMES = {
    "MIT": ["the [MIT] License"],
    "ISC": ["the [ISC] License"],
    "Apache-2.0": ["the [Apache] License, Version [2.0]", "[Apache-2.0]"],
    "BSD-2-Clause": ["the [BSD 2-Clause] License"],
    "BSD-3-Clause": ["the [BSD 3-Clause] License"],
    "MPL-2.0": ["the [Mozilla] Public License, Version [2.0]", "[MPL-2.0]"],
    "GPL-2.0": ["the [GNU General] Public License, version [2]", "[GPL-2.0]"],
    "GPL-3.0": ["the [GNU General] Public License, version [3]", "[GPL-3.0]"],
    "LGPL-2.1": [
        "the GNU [Lesser] General Public License, version [2.1]",
        "[LGPL-2.1]",
    ],
    "LGPL-3.0": ["the GNU [Lesser] General Public License, version [3]", "[LGPL-3.0]"],
    "AGPL-3.0": ["the GNU [Affero] General Public License, version [3]", "[AGPL-3.0]"],
    "CC0-1.0": ["[CC0] 1.0"],
    "CC-BY-4.0": [
        "[CC BY 4.0]",
        "a Creative Commons [Attribution 4.0] International License",
    ],
    "CC-BY-SA-4.0": [
        "[CC BY-SA 4.0]",
        "a Creative Commons [Attribution-ShareAlike 4.0]",
    ],
    "CC-BY-ND-4.0": [
        "[CC BY-ND 4.0]",
        "a Creative Commons [Attribution-NoDerivatives 4.0]",
    ],
    "CC-BY-NC-4.0": [
        "[CC BY-NC 4.0]",
        "a Creative Commons [Attribution-NonCommercial 4.0]",
    ],
    "CC-BY-NC-SA-4.0": ["[CC BY-NC-SA 4.0]"],
    "CC-BY-NC-ND-4.0": ["[CC BY-NC-ND 4.0]"],
}

# Grant clauses taken from the license texts and their standard notices.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software [without
restriction], including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose [with or
without fee] is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, [are
permitted] provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer. 2.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to [endorse or promote] products derived from this software without specific prior
written permission."""

_APACHE = """Licensed under the [Apache] License, Version [2.0] (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at"""

_MOZILLA = """This Source Code Form is subject to the terms of the [Mozilla] Public License, v.
[2.0]. If a copy of the MPL was not distributed with this file, You can obtain one at"""

_GNU = """is free software: you can redistribute it and/or modify it under the terms of the [GNU
{kind}] Public License as published by the Free Software Foundation, either version [{version}] of
the License, or (at your option) any later version."""

_UNLICENSE = """This is free and [unencumbered] software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""

TEMPLATES = (
    Template("MIT", _MIT),
    Template("ISC", _ISC),
    Template("BSD-2-Clause", _BSD),
    Template("BSD-3-Clause", f"{_BSD} {_BSD_THIRD_CLAUSE}"),
    Template("Apache-2.0", _APACHE),
    Template("MPL-2.0", _MOZILLA),
    Template("GPL-2.0", _GNU.format(kind="General", version="2")),
    Template("GPL-3.0", _GNU.format(kind="General", version="3")),
    Template("LGPL-2.1", _GNU.format(kind="Lesser General", version="2.1")),
    Template("LGPL-3.0", _GNU.format(kind="Lesser General", version="3")),
    Template("AGPL-3.0", _GNU.format(kind="Affero General", version="3")),
    Template("Unlicense", _UNLICENSE),
    Template("LicenseRef-All-Rights-Reserved", "[All rights reserved]"),
    *(
        Template(spdx_id, f"licensed [under] {name}")
        for spdx_id, names in _LICENSE_NAMES.items()
        for name in names
    ),
    *(
        Template(spdx_id, f"SPDX-License-[Identifier: {spdx_id}]")
        for spdx_id in _LICENSE_NAMES
    ),
)

# Matches at least one keyword from every template. Must be a valid regex in both Java and Python.
LICENSE_KEYWORD_PATTERN = (
    r"(?i)licen[cs]|rights\W+reserved|permission|redistribut|public\W+domain"
    r"|under\W+(?:cc|[al]?gpl|mpl|apache)"
)
