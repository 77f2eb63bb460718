"""License notices and texts inside documents.

Templates are retrieved by MinHash bands over overlapping windows of a text and verified by
exact containment of their shingles (see :mod:`netpulse.llm.passages`).  SPDX expressions
are read as such, since one identifier may begin like another."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from netpulse.llm.passages import CONTAINMENT, PassageIndex

_TEXTS_AT_ONCE = 500
_IDENTIFIERS = (
    "0BSD AFL-3.0 AGPL-3.0 Apache-1.1 Apache-2.0 Artistic-2.0 BSD-2-Clause BSD-3-Clause BSD-4-Clause BSL-1.0 CC0-1.0 "
    "CDDL-1.0 CDDL-1.1 ECL-2.0 EPL-1.0 EPL-2.0 EUPL-1.1 EUPL-1.2 GFDL-1.2 GFDL-1.3 GPL-1.0 GPL-2.0 GPL-3.0 ISC LGPL-2.0 "
    "LGPL-2.1 LGPL-3.0 MIT MIT-0 MPL-1.1 MPL-2.0 MS-PL MulanPSL-2.0 NCSA OFL-1.1 OSL-3.0 PostgreSQL Python-2.0 Unlicense "
    "UPL-1.0 WTFPL Zlib").split()
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_VERSIONS = ("2.0", "2.5", "3.0", "4.0")
_KNOWN = {name.lower(): name for name in (*_IDENTIFIERS, *(f"CC-{kind}-{version}" for kind in _CREATIVE_COMMONS for version in _VERSIONS))}
_NAME = r"(?:\([ \t]*)*[A-Za-z0-9.+-]+(?:[ \t]*\))*"
_OPERATOR = re.compile(r"[ \t]+(?:OR|AND|WITH)[ \t]+")
_EXPRESSION = re.compile(rf"SPDX-License-Identifier:[ \t]*({_NAME}(?:{_OPERATOR.pattern}{_NAME})*)")
_LATER = re.compile(r"(?:\+|-only|-or-later)$")

# Notices by which common licenses are declared, by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0 header": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    "MIT": "Released under the MIT License",
    "MIT permission": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction"),
    "ISC permission": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    "BSD conditions": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met"),
    "GPL": "This work is licensed under the GNU General Public License, version 3",
    "GPL header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation"),
    "MPL-2.0 header": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "All rights reserved": "All rights reserved",
    "Apache-2.0 text": "Apache License Version 2.0, January 2004",
    "Apache-2.0 name": "Apache License 2.0",
    "BSD-2-Clause name": "BSD 2-Clause",
    "BSD-3-Clause name": "BSD 3-Clause",
    "MIT title": "The MIT License (MIT)",
    "MIT heading": "MIT License Copyright",
    "MIT licensed": "Licensed under the MIT License",
    "MIT distributed": "Distributed under the MIT License",
    "MIT available": "Available under the MIT License",
    "GPL-2.0 name": "GNU General Public License version 2",
    "GPL-2.0 text": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "GPL-3.0 name": "GNU General Public License version 3",
    "GPL-3.0 text": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "LGPL name": "GNU Lesser General Public License",
    "LGPL-2.0 name": "GNU Library General Public License",
    "AGPL name": "GNU Affero General Public License",
    "MPL-2.0 name": "Mozilla Public License Version 2.0",
    "EPL-1.0 name": "Eclipse Public License - v 1.0",
    "EPL-2.0 name": "Eclipse Public License - v 2.0",
    "BSL-1.0 name": "Boost Software License - Version 1.0",
    "OFL-1.1 name": "SIL Open Font License, Version 1.1",
    "CC0-1.0 name": "CC0 1.0 Universal",
    "CC0-1.0 address": "creativecommons.org/publicdomain/zero/1.0",
    "CC0-1.0 waiver": "has waived all copyright and related or neighboring rights to",
    "Unlicense": "This is free and unencumbered software released into the public domain",
    "Zlib conditions": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
        "alter it and redistribute it freely, subject to the following restrictions"),
}
for _kind, _title in _CREATIVE_COMMONS.items():
    for _version in _VERSIONS:
        NOTICES |= {
            f"CC-{_kind}-{_version} short": f"CC {_kind} {_version}",
            f"CC-{_kind}-{_version} name": f"Creative Commons {_title} {_version}",
            f"CC-{_kind}-{_version} address": f"creativecommons.org/licenses/{_kind.lower()}/{_version}"}


# Full texts of short licenses, without the copyright line.
_MIT_REST = (
    "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
    "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
    "furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall "
    "be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT "
    "WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR "
    "A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, "
    "DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION "
    "WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution.")
_BSD_ENDORSEMENT = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission.")
_BSD_DISCLAIMER = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
    "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
NOTICES |= {
    "MIT text": f"{NOTICES['MIT permission'].split(', to deal')[0]}, {_MIT_REST}",
    "BSD-2-Clause text": f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}",
    "BSD-3-Clause endorsement": _BSD_ENDORSEMENT}


def declared_identifiers(text: str | None) -> set[str]:
    """The known licenses of all SPDX expressions in a text, such as "Apache-2.0 OR MIT"."""
    found = set()
    for expression in _EXPRESSION.findall(text or ""):
        for name in _OPERATOR.split(expression):
            known = _KNOWN.get(_LATER.sub("", name.strip("() \t.").lower()))
            if known:
                found.add(known)
    return found


def find_licenses(docs: DataFrame, templates: Mapping[str, str] = NOTICES, id_col: str = "doc_id",
                  text_col: str = "text", containment: float = CONTAINMENT) -> DataFrame:
    """``(id_col, license, containment, shared_shingles, license_shingles)``: every template
    of which a row's text holds at least ``containment``, anywhere and whatever its case,
    punctuation and line breaks.  A template of fewer than five words must be there whole.
    Licenses declared by an SPDX expression are returned as well, as "... identifier" with
    one shingle.  Null and empty texts hold none.

    The templates are sent to every task, so they should be some thousands at most."""
    names, index = list(templates), PassageIndex(list(templates.values()), containment)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), _TEXTS_AT_ONCE):
                part = batch.iloc[start:start + _TEXTS_AT_ONCE]
                rows = [(t, names[n], s, len(index.shingles[n])) for t, n, s in zip(*index.find(part["_text"].tolist()))]
                rows += [(t, f"{name} identifier", 1, 1) for t, text in enumerate(part["_text"]) for name in sorted(declared_identifiers(text))]
                if rows:
                    text, name, shared, sizes = map(np.array, zip(*rows))
                    yield pd.DataFrame({id_col: part[id_col].iloc[text].to_numpy(), "license": name.astype(object),
                                        "containment": shared / sizes, "shared_shingles": shared, "license_shingles": sizes})

    return docs.select(id_col, docs[text_col].alias("_text")).mapInPandas(
        scan, f"{id_col} {docs.schema[id_col].dataType.simpleString()}, license string, containment double, "
              "shared_shingles int, license_shingles int")
