"""Licences found in texts by their notices."""

from __future__ import annotations

import pytest

from tablesmith.llm import licenses

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""


def licences(spark, *texts: str) -> list[list[str]]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["licences"] for r in licenses.find_licences(docs).orderBy("doc_id").collect()]


@pytest.mark.parametrize("mark", ["", "# ", " * ", "// ", "-- ", "; "])
def test_wrapped_notices_in_comments(spark, mark):
    texts = ["\n".join((mark + line).rstrip() for line in notice.split("\n")) for notice in (MIT, GPL)]
    assert licences(spark, *texts) == [["MIT"], ["GPL-3.0"]]


def test_every_notice_of_a_text_counts(spark):
    tags = "".join(f"SPDX-License-Identifier: {name}\n" for name in ("Apache-2.0", "ISC", "MPL-2.0"))
    one_line = "SPDX-License-Identifier: ISC\n" + GPL.replace("\n", " ")
    assert licences(spark, tags + MIT, one_line) == [["Apache-2.0", "ISC", "MIT", "MPL-2.0"], ["GPL-3.0", "ISC"]]


def test_standard_notices_of_common_licences(spark):
    gpl2 = GPL.replace("Foundation, either version 3", "Foundation; either version 2").replace("software:", "software;")
    lgpl = gpl2.replace("program", "library").replace("General", "Lesser General").replace("version 2 ", "version 2.1 ")
    agpl = GPL.replace("General", "Affero General")
    epl = """This program and the accompanying materials are made
available under the terms of the Eclipse Public License 2.0
which is available at https://www.eclipse.org/legal/epl-2.0/"""
    free = "This is free and unencumbered software released into the public domain."
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

   * Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer.
   * Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the
distribution.
"""
    names = """   * Neither the name of Google Inc. nor the names of its
contributors may be used to endorse or promote products derived from
this software without specific prior written permission."""
    found = licences(spark, gpl2, lgpl, agpl, epl, free, bsd, bsd + names)
    assert found == [["GPL-2.0"], ["LGPL-2.1"], ["AGPL-3.0"], ["EPL-2.0"], ["Unlicense"], ["BSD-2-Clause"], ["BSD-3-Clause"]]
