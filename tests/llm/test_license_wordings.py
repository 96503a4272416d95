"""Licences recognised in common headers and notices, wrapped and commented as source files have them."""

from __future__ import annotations

import textwrap

import pytest

from shelfcast.llm.licenses import known_sentences, licenses

GNU = (
    "{start} is free software; you can redistribute it and/or modify it under the terms of the GNU {kind}General Public License "
    "as published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version."
)
BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted {limit}provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions "
    "and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. {names}"
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS".'
)
NAMES = (
    "3. Neither the name of {who} nor the names of its contributors may be used to endorse or promote products derived from this "
    "software without specific prior written permission. "
)
LIMIT = "(subject to the limitations in the disclaimer below) "
FOUNDATION = (
    "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE file "
    "distributed with this work for additional information regarding copyright ownership. The ASF licenses this file to You under "
    'the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'
)
ECLIPSE = "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at"


@pytest.mark.parametrize(("text", "expected"), [
    (FOUNDATION, ["Apache-2.0"]),
    (BSD.format(limit="", names=""), ["BSD-2-Clause"]),
    (BSD.format(limit="", names=NAMES.format(who="the copyright holder")), ["BSD-3-Clause"]),
    (BSD.format(limit="", names=NAMES.format(who="Example Widgets & Sons, Inc.")), ["BSD-3-Clause"]),
    (BSD.format(limit=LIMIT, names=NAMES.format(who="Example Inc.")), ["BSD-3-Clause-Clear"]),
    (GNU.format(start="This program", kind="", version="2"), ["GPL-2.0-or-later"]),
    (GNU.format(start="Widget", kind="", version="3"), ["GPL-3.0-or-later"]),
    (GNU.format(start="This library", kind="Lesser ", version="2.1"), ["LGPL-2.1-or-later"]),
    (GNU.format(start="This program", kind="Affero ", version="3"), ["AGPL-3.0-or-later"]),
    (ECLIPSE, ["EPL-2.0"]),
    ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
])
def test_wordings(text, expected):
    commented = "\n".join(f" * {line}" for line in textwrap.wrap(text, 70))
    assert licenses(known_sentences(f"/*\n{commented}\n */\nint main;")) == expected


@pytest.mark.parametrize(("tag", "expected"), [
    ("GPL-2.0", ["GPL-2.0-only"]),
    ("GPL-2.0+", ["GPL-2.0-or-later"]),
    ("MIT OR Apache-2.0", ["Apache-2.0", "MIT"]),
    ("(MIT OR Apache-2.0) AND Zlib", ["Apache-2.0", "MIT", "Zlib"]),
    ("GPL-2.0-only WITH Classpath-exception-2.0", ["GPL-2.0-only"]),
    ("BSD-3-Clause-Clear", ["BSD-3-Clause-Clear"]),
    ("BSD-3-Clause-Unheard-Of", []),
    ("mit.", ["MIT"]),
    ("", []),
])
def test_tag_expressions(tag, expected):
    assert licenses(known_sentences(f"// SPDX-License-Identifier: {tag}\n\nfn main() {{}}")) == expected
