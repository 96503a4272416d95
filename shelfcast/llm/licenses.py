"""Licences recognised from the sentences they are made of."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.common import session

#: Sentences of public licence texts and notices, by identifier; {name} stands for one to twelve words, such as a company.
SENTENCES = {
    "mit-notice": "Released under the MIT License.",
    "mit-notice-2": "Licensed under the MIT License.",
    "apache-2-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-2-header": 'Licensed under the Apache License, Version 2.0 (the "License"); '
    "you may not use this file except in compliance with the License.",
    "apache-2-foundation": 'The ASF licenses this file to You under the Apache License, Version 2.0 (the "License"); '
    "you may not use this file except in compliance with the License.",
    "apache-2-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "apache-2-as-is": "Unless required by applicable law or agreed to in writing, software distributed under the License "
    'is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    "gpl-3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-2-notice": "under the terms of the GNU General Public License version 2 as published by the Free Software Foundation",
    "gpl-2-notice-2": "under the terms of the GNU General Public License as published by the Free Software Foundation; "
    "version 2 of the License.",
    "gpl-no-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; "
    "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "cc-by-nc-4-notice": "Licensed under CC BY-NC 4.0.",
    "cc-by-4-notice": "Licensed under CC BY 4.0.",
    "cc-by-sa-4-notice": "Licensed under CC BY-SA 4.0.",
    "cc0-notice": "To the extent possible under law, the author has waived all copyright and related rights to this work.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    'associated documentation files (the "Software"), to deal in the Software without restriction, including without '
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or "
    "substantial portions of the Software.",
    "as-is-software": 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT '
    "NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met:",
    "bsd-clear-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "(subject to the limitations in the disclaimer below) provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of {name} nor the names of its contributors may be used to endorse or "
    "promote products derived from this software without specific prior written permission.",
    "mpl-2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "epl-1-notice": "made available under the terms of the Eclipse Public License v1.0",
    "epl-2-notice": "made available under the terms of the Eclipse Public License 2.0",
    "epl-2-notice-2": "made available under the terms of the Eclipse Public License v2.0",
    "epl-2-notice-3": "made available under the terms of the Eclipse Public License v. 2.0",
    "unlicense-notice": "This is free and unencumbered software released into the public domain.",
}

#: A licence applies where all sentences of a rule follow each other in this order; earlier rules win over later ones that start inside them.
RULES = [
    ("Apache-2.0", ["apache-2-header", "apache-2-copy", "apache-2-as-is"]),
    ("Apache-2.0", ["apache-2-header"]),
    ("Apache-2.0", ["apache-2-foundation"]),
    ("Apache-2.0", ["apache-2-notice"]),
    ("MIT", ["mit-grant", "mit-condition", "as-is-software"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-notice-2"]),
    ("ISC", ["isc-grant"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-3-Clause-Clear", ["bsd-clear-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("GPL-2.0-only", ["gpl-2-notice"]),
    ("GPL-2.0-only", ["gpl-2-notice-2"]),
    ("GPL-3.0-only", ["gpl-3-notice"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4-notice"]),
    ("CC-BY-4.0", ["cc-by-4-notice"]),
    ("CC0-1.0", ["cc0-notice"]),
    ("MPL-2.0", ["mpl-2-notice"]),
    ("EPL-1.0", ["epl-1-notice"]),
    ("EPL-2.0", ["epl-2-notice"]),
    ("EPL-2.0", ["epl-2-notice-2"]),
    ("EPL-2.0", ["epl-2-notice-3"]),
    ("Unlicense", ["unlicense-notice"]),
]

#: GNU licences whose notice allows any later version: identifier, title, version.
OR_LATER = [
    ("GPL-2.0-or-later", "GNU General Public License", "2"),
    ("GPL-3.0-or-later", "GNU General Public License", "3"),
    ("LGPL-2.1-or-later", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0-or-later", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0-or-later", "GNU Affero General Public License", "3"),
]
SENTENCES |= {
    f"{name.lower()}-notice": f"under the terms of the {title} as published by the Free Software Foundation, "
    f"either version {version} of the License, or (at your option) any later version."
    for name, title, version in OR_LATER
}
RULES += [(name, [f"{name.lower()}-notice"]) for name, _, _ in OR_LATER]

#: Licences that are recognised by their SPDX tag.
TAGGED = [
    "0BSD", "AGPL-3.0-only", "AGPL-3.0-or-later", "Apache-2.0", "Artistic-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSD-3-Clause-Clear",
    "BSL-1.0", "CC-BY-4.0", "CC-BY-NC-4.0", "CC-BY-SA-4.0", "CC0-1.0", "EPL-1.0", "EPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later",
    "GPL-3.0-only", "GPL-3.0-or-later", "ISC", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later",
    "MIT", "MIT-0", "MPL-2.0", "Unlicense", "Zlib",
]
SENTENCES |= {f"spdx-{name.lower()}": f"SPDX tag {name} ends" for name in TAGGED}
RULES += [(name, [f"spdx-{name.lower()}"]) for name in TAGGED]

#: An SPDX tag with its expression: licences joined by AND or OR, each perhaps WITH an exception.
_NAME = r"\(*[a-z0-9][a-z0-9.+-]*\)*"
_TAG = re.compile(rf"spdx-license-identifier\W*({_NAME}(?:[ \t]+(?:and|or|with)[ \t]+{_NAME})*)", re.IGNORECASE)
_JOINT = re.compile(r"[ \t]+(?:and|or)[ \t]+", re.IGNORECASE)
_NOT_WORD = re.compile(r"[^a-z0-9]+")


def scan(docs: DataFrame) -> DataFrame:
    """The licences that every row of ``docs`` (doc_id, text) states.

    Sentences are compared by their lower-case letters and digits, so layout,
    comment signs and punctuation don't matter, and a known sentence is found
    anywhere in a text, also across line breaks.  An SPDX tag counts as one
    sentence for each licence of its expression.  The sequence of known
    sentences is then matched against RULES.  Null and empty texts state no
    licence.  Repeated rows give repeated results, and other columns are not read.

    Returns doc_id, licenses (sorted, without repeats) and sentences (identifiers in order).
    """
    session(docs)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [known_sentences(t) if isinstance(t, str) else [] for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "licenses": [licenses(f) for f in found], "sentences": found})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInPandas(find, "doc_id long, licenses array<string>, sentences array<string>")


def normalised(text: str) -> str:
    """Lower-case words of letters and digits between single spaces."""
    return f" {_NOT_WORD.sub(' ', text.lower()).strip()} "


def _tag_sentences(tag: re.Match) -> str:
    """One sentence for each licence of an SPDX tag; names without "only" or "or later" are completed."""
    names = [part.split()[0].strip("().").lower() for part in _JOINT.split(tag[1])]
    full = [re.sub(r"^([al]?gpl-[0-9.]+)(\+?)$", lambda m: m[1] + ("-or-later" if m[2] else "-only"), n) for n in names]
    return "".join(f" SPDX tag {name} ends " for name in full)


def _pattern(sentence: str) -> str:
    return r"(?:[a-z0-9]+ ){1,12}?".join(normalised(part).lstrip() for part in sentence.split("{name}")).strip()


_PATTERNS = {_pattern(sentence): name for name, sentence in SENTENCES.items()}
#: Sentences that contain a variable name.
_OPEN = [(re.compile(pattern), name) for pattern, name in _PATTERNS.items() if "{name}" in SENTENCES[name]]
#: Normalised sentences in one expression, longest first so that a sentence wins over its beginning.
_KNOWN = re.compile(r"(?<= )(?:" + "|".join(sorted(_PATTERNS, key=len, reverse=True)) + r")(?= )")
#: Words of which every sentence has one; a text without them needs no closer look.
_HINT = re.compile(r"licen|permi|redistribut|warrant|copyright|unencumbered", re.IGNORECASE)


def known_sentences(text: str) -> list[str]:
    """Identifiers of the known sentences of a text, in order."""
    if not _HINT.search(text):
        return []
    found = _KNOWN.findall(normalised(_TAG.sub(_tag_sentences, text)))
    return [_PATTERNS.get(s) or next(name for pattern, name in _OPEN if pattern.fullmatch(s)) for s in found]


def licenses(sentences: list[str]) -> list[str]:
    """Licences whose rules match a sequence of sentence identifiers."""
    found, at = set(), 0
    while at < len(sentences):
        fitting = [(name, rule) for name, rule in RULES if sentences[at : at + len(rule)] == rule]
        if fitting:
            found.add(fitting[0][0])
        at += len(fitting[0][1]) if fitting else 1
    return sorted(found)
