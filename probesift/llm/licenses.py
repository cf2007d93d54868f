"""Recognise licence texts by the digest of their canonical form.

A licence is the same text whatever its case, punctuation, line breaks,
copyright holder or regional spelling.  With these normalised away, a digest of
the whole text identifies it, and a hash join finds it among known licences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from probesift.llm.tables import table

#: Spellings that mean the same, each with the one that stands for them.
SPELLINGS = {"licence": "license", "isation": "ization", "whilst": "while", "favour": "favor", "per cent": "percent", "non infringement": "noninfringement", "https": "http"}

_PERMISSION = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal "
    "in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
    "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:")
_AS_IS = (
    "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS "
    "FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER "
    "IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_ISC_AS_IS = (
    "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND "
    "FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF "
    "USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF "
    "THIS SOFTWARE.")
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation "
    "and/or other materials provided with the distribution. ")
_BSD_NAMES = "Neither the name of {} nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission. "
_BSD_AS_IS = (
    "THIS SOFTWARE IS PROVIDED BY THE {} AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF "
    "MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE {} OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, "
    "INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR "
    "PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR "
    "OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
_HOLDERS, _REGENTS = (_BSD_AS_IS.format(who, who) for who in ("COPYRIGHT HOLDERS", "REGENTS"))
_HOLDER = _BSD_AS_IS.format("COPYRIGHT HOLDERS", "COPYRIGHT HOLDER")
_UNLICENSE = (
    "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, "
    "either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means. In jurisdictions that recognize copyright "
    "laws, the author or authors of this software dedicate any and all copyright interest in the software to the public domain. We make this dedication for the "
    "benefit of the public at large and to the detriment of our heirs and successors. We intend this dedication to be an overt act of relinquishment in perpetuity "
    "of all present and future rights to this software under copyright law. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, "
    "INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE "
    "FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE "
    "USE OR OTHER DEALINGS IN THE SOFTWARE.")
#: Licence texts and the one-line notices that stand for them, with their SPDX identifiers.
KNOWN = [
    ("MIT", f"{_PERMISSION} The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. {_AS_IS}"),
    ("MIT", f"MIT License {_PERMISSION} The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. {_AS_IS}"),
    ("ISC", f"{_ISC}, provided that the above copyright notice and this permission notice appear in all copies. {_ISC_AS_IS}"),
    ("0BSD", f"{_ISC}. {_ISC_AS_IS}"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    *(("BSD-2-Clause", title + _BSD + end) for title in ("", "BSD 2-Clause License ") for end in (_HOLDERS, _HOLDER)),
    *(("BSD-3-Clause", title + _BSD + "3. " + _BSD_NAMES.format("the copyright holder") + end) for title in ("", "BSD 3-Clause License ") for end in (_HOLDERS, _HOLDER)),
    ("BSD-3-Clause", _BSD + "3. " + _BSD_NAMES.format("the University") + _REGENTS),
    *(("Unlicense", _UNLICENSE + end) for end in ("", " For more information, please refer to <https://unlicense.org>", " For more information, please refer to <https://unlicense.org/>")),
]
#: Digests of longer licences' canonical texts, with and without the advice on how to apply them.
DIGESTS = {
    "Apache-2.0": ["1503ed7ce6c2188ed269646562607a76b5c74bff588f36b20862ee3af525f3ea", "f9138026e58bdb767e6c6e974637ff9aacbaedf2695e30fef144e5d7d84448ff", "6fb8411669deea22294b6190fad00b8e39899d0b7b6c5cf97a3b15b47e129c38"],
    "GPL-1.0-only": ["8f586b09c093668e2db772bdcfc1d5dc0b03e0e862fccbff035e1bf134e9b224", "6375a768fd262bf5281905a9585411d2d0fb4ea15cb08cfcba49f73fedb82abc", "89f75ffda938e788be38679f9f83e317c2a03398fccf03ee60505d44d1bf9f70"],
    "GPL-2.0-only": ["efe73660e5476cf0368fc0fc143f624ff9d1b73c4484b14a9969dd20c5786821", "e1270b653c300290e7c039142bccb8776f9b5d14e8a05bc4e87dc7d1614a3b34", "6d332dc4c3c5293a73c6c9da402f9bbc970b3bb1eb472f577e00580573469808"],
    "GPL-3.0-only": ["eaab5d82fdcca441d83a1913bbf07e4de3a739e190578c0bffde24f84e93bb2a", "ac6b52d57c0104e687039148f7b8e370e04c9bb5705bb786f8ef814eb65e8636", "092a7f3b82e6c22949b46388bca99e725b6e756f1c2b1e3f575447fbd44b6191"],
    "LGPL-2.0-only": ["61af4dcea4e412e8ccfb8877fd2762bd6d962f8d42a9fa2c06cf7b4613f2c908", "504542bce5421b0f5a7e63ddb55443ccb300b27a65ba6bfc1370fed16a3af260", "430627da7218a92ab4a6d75d5140cdb70ee750be7a53f913299b37e0d1b0eea2"],
    "LGPL-2.1-only": ["4d55922bdeafabde164d75448bbfb0b474bf952bbb541325364010900acd9891", "48d2010e70a815a564f914b0c7c1e80d7a6843793348fed3684c957112fe0aa4", "bf2f0c6bf1c47b3b1e3cbedeefecddd1e7db21d1919858d45c2f918efaf426df"],
    "LGPL-3.0-only": ["aae2b222477171fb64e298e7965e768a9a6f85320646b266c94399ac029d42be"],
    "MPL-1.1": ["a1b36de49a400e3d3385d5987188db954a084f9876243aa7207cd91de3f24a7b"],
    "MPL-2.0": ["f82071285728ca3ec7685ee9bc4acdae0b8267142a4d20b8f1805eabedb4a98a"],
    "CC0-1.0": ["96bdc7f63190fb4bd1ae584b890300ed7517d858b34c945642a3b9b2f1612a5f"],
    "Artistic": ["08f1dc258c8f9e175155356aa1dd0dead8cfdec586bc1bb4c8b1452699a91702"],
    "GFDL-1.2-only": ["94541e73869af10ab6bd68a29575eede324e54e7d5237e7386d12444f593af60"],
    "GFDL-1.3-only": ["a92fdbaeafedd9cbeb812ebbded06ee07e3b1427c81cfc333e682109c594d826"],
}

_COPYRIGHT = r"(?im)^\W*(?:copyright\s*(?:\(c\)|©|[0-9]{4})|\(c\)\s*[0-9]{4}|©|all rights reserved).*$"

#: Titles above short licences, and marks before the conditions of the BSD licences, in canonical form.
_TITLE = r"^(?:the )?(?:mit|isc|(?:new |simplified )?bsd(?: [023] clause)?) license(?: (?:mit|isc))? (?=permission|redistribution)"
_MARK = r"\b[0-9a-z] (?=redistributions of source code must|redistributions in binary form must|neither the name of)"


def canonical_lines(text: Column) -> Column:
    """A text's lines in canonical form, without copyright lines; positions are kept."""
    plain = F.regexp_replace(F.lower(F.regexp_replace(text, _COPYRIGHT, "")), r"[^\p{L}\p{N}\n]++", " ")
    for spelling, standard in SPELLINGS.items():
        plain = F.replace(plain, F.lit(spelling), F.lit(standard))
    return F.transform(F.split(plain, "\n"), lambda line: F.trim(line))


def canonical_whole(lines: Column) -> Column:
    """A whole text in canonical form, without a title and list marks, which differ from copy to copy."""
    whole = F.regexp_replace(F.array_join(F.filter(lines, lambda x: x != ""), " "), _TITLE, "")
    return F.when(whole.contains("redistributions of source code must"), F.regexp_replace(whole, _MARK, "")).otherwise(whole)


def digest(canonical: Column) -> Column:
    return F.sha2(canonical.cast("binary"), 256)


def known_digests(known: DataFrame) -> DataFrame:
    """Digests of known licences, given as license_id and text; nulls and blank texts are left out."""
    whole = canonical_whole(canonical_lines(F.col("text")))
    return known.select("license_id", whole.alias("whole")).where("license_id is not null and whole <> ''").select("license_id", digest(F.col("whole")).alias("digest")).distinct()


def licenses(docs: DataFrame, known: DataFrame, digests: dict[str, list[str]] | None = None) -> DataFrame:
    """Known licences that are a whole document or a whole line of one.

    ``known`` has license_id and text; ``digests`` maps further licences to the
    digests of their canonical texts, :data:`DIGESTS` by default.  Returns a row per find: doc_id,
    license_id and line, counted from 1, or 0 where the document as a whole is
    the licence.  Null, empty and blank texts have none.  Repeated rows repeat
    their finds.  Other columns are ignored.
    """
    listed = [(i, d) for i, found in (DIGESTS if digests is None else digests).items() for d in found]
    wanted = known_digests(known).union(docs.sparkSession.createDataFrame(listed, "license_id string, digest string")).distinct()
    lines = docs.select("doc_id", canonical_lines(F.col("text")).alias("lines"))
    whole = canonical_whole(F.col("lines"))
    parts = lines.select("doc_id", F.posexplode(F.concat(F.array(whole), F.when(F.size("lines") > 1, F.col("lines")).otherwise(F.array().cast("array<string>")))).alias("line", "canonical"))
    return parts.where("canonical <> ''").select("doc_id", "line", digest(F.col("canonical")).alias("digest")).join(F.broadcast(wanted), "digest").select("doc_id", "license_id", "line")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences and licence notices in every document."""
    return licenses(table(spark, folder, "documents"), spark.createDataFrame(KNOWN, "license_id string, text string"))
