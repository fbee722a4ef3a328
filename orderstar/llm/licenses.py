"""Known licence texts and notices in documents, found by the digest of a canonical form.

Two texts have the same canonical form when they differ only in case, punctuation, line
breaks, copyright lines and British or American spelling. Whole documents, each of their
lines, and runs of lines that begin like a licence and are as long as one are looked up by
digest in a table of known texts, which takes one hash join and no comparison of texts.

Full texts are found under any title and before any appendix or code. A BSD text that names
its holder in the last clause is another text for each name; the usual ones are known. Of
CC-BY-NC-4.0 only notices are known, not the full text.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm.columns import let
from orderstar.operators.joins import broadcastable

# SPDX identifiers with licence texts and the notices commonly used for the licence.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License, Version 2.0 (the \"License\")", "Apache License 2.0", "Apache-2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "BSD-2-Clause", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "BSD-3-Clause", "New BSD License"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GNU GPL v2", "GPL-2.0"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GNU GPL v3", "GPL-3.0"],
    "ISC": ["ISC License"],
    "LGPL-2.1-only": ["GNU Lesser General Public License, version 2.1", "GNU LGPL v2.1", "LGPL-2.1"],
    "LGPL-3.0-only": ["GNU Lesser General Public License, version 3", "GNU LGPL v3", "LGPL-3.0"],
    "MIT": ["MIT License", "MIT License (MIT)", "The MIT License (MIT)"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL-2.0"],
}
NOTICES = ["{}", "{} License", "Licensed under {}", "Licensed under the {}", "Released under {}", "Released under the {}",
           "Distributed under the {}", "This work is licensed under the {}", "This work is licensed under {}",
           "This work is licensed under a {}", "SPDX-License-Identifier: {}"]

# Full texts without titles, preliminary notes and appendices: length and digest in canonical form.
TEXTS = {
    "Apache-2.0": [
        (8769, "2d37765a446fca2051a21f4338367a76f07e7342e831e4f23fbaea4874b946ef"),
        (8761, "2a444001bbfdfa6ec2d589da63228c9e4eac14c93a3963d86a19c9e6c59c5f09")],
    "BSD-2-Clause": [
        (1197, "df88d8960b56d0a80d98639fd8b81ae213ef22db2098aba1daebd82e83335e05"),
        (1193, "fcf3f28534056c4e42dd115698f503b4fc4bd445724cd79fd9d6d28967334165"),
        (1196, "7d77d3e4d10a15b15c791e68a0e602ca44d80eec3a6ab2cfb6634214f09faa95"),
        (1192, "bc70963f1a7828e88d0dfdc6c04a4748c83207fd1d4a76d462a7f863d7308886"),
        (1194, "994e702daecce0d0b6dfeccb281a51e389e4bedf0231d904f9d7c35af5cf9fb6"),
        (1176, "dc1b7f8b8b08fcd8091193ca0e8b81f9e0f9b4b9cce5ae9bd0474a6df931ce75"),
        (1178, "f186461097f13d3ff378d28d7e6ac066ac4cfbdc2d8a9583ef08857c97357953")],
    "BSD-3-Clause": [
        (1386, "f34f7fff00550dafa0af815c2abbda2f644e00fc77a4b6ad78d9314c37c3fa27"),
        (1380, "812f04eae59bb95e5f912dcfbe8682471d51662b6f9113f45bbafcc3bd5635db"),
        (1379, "6a11fb50a4859f35635dceb567c50ae03e1d6500cecf035910896570066262eb"),
        (1361, "b271137c6dc5158dc44f351a2392dc48ada8018a7e253b93ea3d51724b3e40b4"),
        (1371, "abd4bc401b76eef172c137d1ee11e7247cd9042c32efcde79948338f6cd82c70"),
        (1376, "073160d47218093c123be03c65e71ddf46d575d5e1d50c0f1e0ba0f633fca48d"),
        (1370, "6047ef0e94e51e4d8e3eaf983fd56e8804dc5148b66d2f4060fb87e13c351a24"),
        (1376, "aa438415d6b2ea37d3f5c9251b8c1601533df53e0a8904dfc654655dc756a32a"),
        (1369, "78c0b3509358c40219f7dddc9217a3b08aa7ebb8624346d9fb6d7bf64e5591c9")],
    "CC-BY-4.0": [(12444, "3c3149caf0704ab76567787a85c04ebe799447efb902d74b2266c5740eaf228a")],
    "CC-BY-SA-4.0": [(13677, "b0bcf235b4021f292ed0ceddbcbb2a1c121c0e770a8026d7a36ea89d403116d0")],
    "CC0-1.0": [(6182, "249e98cc3a0d5e3e5cca3f1a7b27ef3ac801ecf21ce8d547009358eaec1e6a12")],
    "GPL-2.0-only": [
        (14235, "e36757c02592652c0a20e19a995091d0565cc05bddc7f9f77496bc418e08e781"),
        (14236, "0ed394656bdb2531acefa016a1e690e194753e172306e0cc80dac6c80fc1e1a6")],
    "GPL-3.0-only": [(30773, "8e4262e713ec7cdac4b1c6e06a1ba95c15a67575ed4c7e349b88970c4d6cc40d")],
    "ISC": [(679, "217da0747cec63a2e734185db11cbaa819bcd9e5b83cd12f812128fffe66e26a")],
    "LGPL-2.1-only": [(22946, "797dcd8e8774de28d0c22cd8192d71af6db48d69c7e7c5a7e2a69647bb75c5c1")],
    "LGPL-3.0-only": [(6930, "faf8475b14657cb6aa43e0a343293fec0a018eac5ec2582edf52f693ec5d254a")],
    "MIT": [(988, "4f27684741558f57280172c2f0f5501e2eedecffa4234237e4850d6055a6269a")],
    "MPL-2.0": [(13626, "8762c64d63c12142f750dc08ca7e57a7a88b42838eea04fc18282b2068d1d761")],
}
OPENINGS = ("^(?:1 definitions|by exercizing the licensed|permission is hereby granted|permission to use copy|preamble|redistribution and use in"
            "|statement of purpose|terms and conditions for use|this version of the gnu)\\b")
LENGTHS = sorted({length for texts in TEXTS.values() for length, _ in texts})

# Spelling: licence/license, authorise/authorize, favour/favor.
SPELLINGS = [("(licen|defen|offen)c(e[sd]?|ing)\\b", "$1s$2"), ("(\\p{L}{3})is(e[sd]?|ing|ations?)\\b", "$1iz$2"),
             ("\\b(fav|hon|behavi|endeav|col)our", "$1or")]
COPYRIGHT_LINE = "^(?:portions )?(?:copyright|c) (?:c )?[0-9]{4}\\b|^all rights reserved$|^$"


def canonical_lines(text: Column) -> Column:
    """The lines of a text in canonical form, without copyright and empty lines."""
    form = F.regexp_replace(F.lower(F.replace(text, F.lit("©"), F.lit("(c)"))), "[^\\p{L}\\p{N}\\n]+", " ")
    for pattern, spelling in SPELLINGS:
        form = F.regexp_replace(form, pattern, F.lit(spelling))
    return F.filter(F.transform(F.split(form, "\n"), lambda line: F.trim(line)), lambda line: ~line.rlike(COPYRIGHT_LINE))


def _digest(lines: Column) -> Column:
    return F.sha2(F.array_join(lines, " "), 256)


def known_licenses(spark: SparkSession) -> DataFrame:
    """``license`` and ``digest`` of the licence texts and notices listed above."""
    texts = [("MIT", MIT), ("ISC", ISC), *((spdx, notice.format(name)) for spdx, names in NAMES.items()
                                           for name in names for notice in NOTICES)]
    rows = [*({"license": spdx, "text": text} for spdx, text in texts),
            *({"license": spdx, "digest": digest} for spdx, known in TEXTS.items() for _, digest in known)]
    table = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), "array<struct<license string, text string, digest string>>")))
    return table.select("license", F.coalesce("digest", _digest(canonical_lines(F.col("text")))).alias("digest")).distinct()


def _full_texts(lines: Column) -> Column:
    """First line (from 1) and digest of each run of lines that may be a full text. Runs of
    one line and of all lines are left out."""
    def runs(start: Column) -> Column:
        # Each line has a character and a break at least, so the longest text fits in the slice.
        rest = F.array_join(F.slice(lines, start, LENGTHS[-1] // 2 + 2), "\n")
        return let(rest, lambda text: F.filter(F.transform(
            F.filter(F.array(*map(F.lit, LENGTHS)), lambda n: (F.substring(text, n + 1, 1) == "\n") | ((F.length(text) == n) & (start > 1))),
            lambda n: let(F.substring(text, 1, n), lambda run: F.when(F.contains(run, F.lit("\n")), F.struct(
                start.alias("line"), F.sha2(F.translate(run, "\n", " "), 256).alias("digest"))))), F.isnotnull))

    starts = F.filter(F.transform(lines, lambda line, i: F.when(line.rlike(OPENINGS), i + 1)), F.isnotnull)
    return F.flatten(F.transform(starts, runs))


def find_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``doc_id``, ``line`` and ``license`` of every known text in ``docs``.

    ``line`` is 0 for a whole document and otherwise the line where the text begins,
    counting the lines left in canonical form. A document of one such line is reported as
    a whole only. Repeated rows give repeated results, a NULL id is returned as it is, and
    NULL and empty texts match nothing. A text known under several licences gives a row for
    each.
    """
    # The built-in table has a few hundred rows; another one is broadcast if it is small.
    known = F.broadcast(known_licenses(docs.sparkSession)) if known is None else F.broadcast(known) if broadcastable(known) else known
    numbered = lambda lines: F.transform(lines, lambda x, i: F.struct((i + 1).alias("line"), F.sha2(x, 256).alias("digest")))
    digests = let(canonical_lines(F.col("text")), lambda lines: F.when(F.size(lines) > 0, F.concat(
        F.array(F.struct(F.lit(0).alias("line"), _digest(lines).alias("digest"))),
        F.when(F.size(lines) > 1, F.concat(numbered(lines), _full_texts(lines))).otherwise(F.array()))))
    texts = docs.select("doc_id", F.inline(digests))
    return texts.join(known, "digest").select("doc_id", "line", "license")
