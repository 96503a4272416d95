"""Licences stated by an SPDX tag."""

from __future__ import annotations

import pytest

from shelfcast.llm.licenses import known_sentences, licenses


@pytest.mark.parametrize("name", ["GPL-2.0-only", "BSD-2-Clause", "LGPL-2.1-or-later", "AGPL-3.0-only", "EPL-2.0", "Unlicense", "MIT", "MIT-0"])
def test_tags_name_their_licence(name):
    assert licenses(known_sentences(f"# SPDX-License-Identifier: {name}\nimport os")) == [name]
