"""Known licence texts and notices. A catalogue has the columns ``licence``, ``terms`` and ``text``."""

from __future__ import annotations

from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Ordered from least to most restrictive.
LICENCE_CATEGORIES = (
    "public_domain",
    "permissive",
    "share_alike",
    "unclassified",
    "no_derivatives",
    "non_commercial",
    "reserved",
)

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# SPDX identifier -> (category, aliases used in notices).
LICENCE_NAMES = {
    "0BSD": ("permissive", ["BSD Zero Clause"]),
    "AGPL-3.0-only": (
        "share_alike",
        ["GNU Affero General Public License 3", "GNU AGPL 3", "AGPL 3"],
    ),
    "Apache-2.0": ("permissive", ["Apache License 2.0"]),
    "BSD-2-Clause": ("permissive", ["2-Clause BSD", "Simplified BSD"]),
    "BSD-3-Clause": ("permissive", ["3-Clause BSD", "New BSD"]),
    "BSL-1.0": ("permissive", ["Boost Software License 1.0"]),
    "CC0-1.0": ("public_domain", ["CC0", "CC0 1.0 Universal"]),
    "EPL-2.0": ("share_alike", ["Eclipse Public License 2.0"]),
    "GFDL-1.3-only": (
        "share_alike",
        ["GNU Free Documentation License 1.3", "GFDL 1.3"],
    ),
    "GPL-2.0-only": (
        "share_alike",
        ["GNU General Public License 2", "GNU GPL 2", "GPL 2"],
    ),
    "GPL-3.0-only": (
        "share_alike",
        ["GNU General Public License 3", "GNU GPL 3", "GPL 3"],
    ),
    "ISC": ("permissive", []),
    "LGPL-2.1-only": (
        "share_alike",
        ["GNU Lesser General Public License 2.1", "GNU LGPL 2.1", "LGPL 2.1"],
    ),
    "LGPL-3.0-only": (
        "share_alike",
        ["GNU Lesser General Public License 3", "GNU LGPL 3", "LGPL 3"],
    ),
    "MIT": ("permissive", []),
    "MPL-2.0": ("share_alike", ["Mozilla Public License 2.0"]),
    "Unlicense": ("public_domain", []),
    "Zlib": ("permissive", []),
}

# Creative Commons code -> (category, title). Every code exists in each of the versions below.
CREATIVE_COMMONS = {
    "BY": ("permissive", "Attribution"),
    "BY-SA": ("share_alike", "Attribution-ShareAlike"),
    "BY-ND": ("no_derivatives", "Attribution-NoDerivatives"),
    "BY-NC": ("non_commercial", "Attribution-NonCommercial"),
    "BY-NC-SA": ("non_commercial", "Attribution-NonCommercial-ShareAlike"),
    "BY-NC-ND": ("non_commercial", "Attribution-NonCommercial-NoDerivatives"),
}
CREATIVE_COMMONS_VERSIONS = {
    "2.0": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}

# One-line notices follow the pattern: subject, verb, article, licence name, ending.
SUBJECTS = (
    "",
    "This work is",
    "This project is",
    "This software is",
    "This file is",
    "Content is",
)
VERBS = ("licensed under", "released under", "distributed under", "available under")
ARTICLES = ("", "the", "a", "the terms of the")
ENDINGS = ("", "License")

MIT_TEXT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation
the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE.
"""

ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted"""
ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"
ISC_DISCLAIMER = """.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE
OR PERFORMANCE OF THIS SOFTWARE.
"""

BSD_GRANT = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
"""
BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE
USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

FULL_TEXTS = {
    "0BSD": ISC_GRANT + ISC_DISCLAIMER,
    "BSD-2-Clause": BSD_GRANT + BSD_DISCLAIMER,
    "BSD-3-Clause": BSD_GRANT + BSD_THIRD_CLAUSE + BSD_DISCLAIMER,
    "ISC": ISC_GRANT + ISC_CONDITION + ISC_DISCLAIMER,
    "MIT": MIT_TEXT,
}

GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version {} of the License, or (at your
option) any later version."""

# Opening paragraphs of the standard source file headers for longer licences.
HEADERS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    "GPL-2.0-or-later": GPL_HEADER.format(2),
    "GPL-3.0-or-later": GPL_HEADER.format(3),
}


def _all_names() -> dict[str, tuple[str, list[str]]]:
    names = dict(LICENCE_NAMES)
    for licence, (category, aliases) in LICENCE_NAMES.items():
        if licence.endswith("-only"):
            names[licence.replace("-only", "-or-later")] = category, [
                f"{name} or later" for name in aliases
            ]
    for code, (category, title) in CREATIVE_COMMONS.items():
        for version, jurisdiction in CREATIVE_COMMONS_VERSIONS.items():
            full_name = f"Creative Commons {title} {version}"
            names[f"CC-{code}-{version}"] = category, [
                full_name,
                f"{full_name} {jurisdiction}",
            ]
    return names


def built_in_catalogue(spark: SparkSession) -> DataFrame:
    """Build a catalogue of common licence notices and the full texts of short licences, with and without titles."""
    entries = [(ALL_RIGHTS_RESERVED, "reserved", "All rights reserved.")]
    for licence, (category, aliases) in _all_names().items():
        names = [licence, *aliases]
        texts = [
            " ".join(parts)
            for parts in product(SUBJECTS, VERBS, ARTICLES, names, ENDINGS)
        ]
        texts += [
            " ".join(parts)
            for parts in product(("SPDX-License-Identifier:", "License:"), names)
        ]
        if licence in FULL_TEXTS:
            titles = product(("", "The"), names, ENDINGS, ("", f"({licence})"))
            texts += [
                FULL_TEXTS[licence],
                *(" ".join(title) + FULL_TEXTS[licence] for title in titles),
            ]
        if licence in HEADERS:
            texts.append(HEADERS[licence])
        entries += [(licence, category, text) for text in texts]
    return spark.createDataFrame(
        pa.table(dict(zip(("licence", "terms", "text"), zip(*entries))))
    )


def read_catalogue(spark: SparkSession, directory: str) -> DataFrame:
    """Read a catalogue from a directory of licence texts named by identifier, as in the SPDX licence list."""
    category_map = F.create_map(
        *(
            F.lit(item)
            for licence, (category, _) in _all_names().items()
            for item in (licence, category)
        )
    )
    licence = F.regexp_replace(F.col("_metadata.file_name"), r"\.txt$", "")
    category = F.coalesce(
        F.try_element_at(category_map, licence), F.lit("unclassified")
    )
    texts = spark.read.text(directory, wholetext=True)
    return texts.select(
        licence.alias("licence"), category.alias("terms"), F.col("value").alias("text")
    )
