"""Finding licence texts by what they say.

A licence keeps its meaning when it is set in other case, punctuation or line breaks, names
another copyright holder or uses another spelling. canonical() removes these differences.
What is left of a known text is looked for anywhere in a document, so it does not matter
into how many paragraphs a licence is set or what stands around it. Only short notices must
fill whole lines, as the words beside them can turn their meaning ("not licensed under ...").
"""

from __future__ import annotations

import re
from collections import Counter
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Known texts of fewer words must fill whole lines.
NOTICE_WORDS = 20

#: Lines that name a copyright holder, in lower case.
OWNERS = r"(?m)^[ \t]*(copyright|\(c\)|©)[^\n]*(\d{4}|[\[<{](yyyy|year)|\(c\)|©)[^\n]*$|all rights reserved\.?"

#: Where BSD texts name the holder, once signs are gone.
HOLDERS = (r"\b(neither the names? of|software is provided by|in no event shall)((?: [^ ]+){1,15}?) "
           r"(nor the names of [^ ]+ contributors|and contributors as is|or contributors be liable)\b")

#: The heading of a licence text, once its signs are gone. Something must follow.
TITLE = (r"^(the )?(mit|isc|apache|artistic|zlib|boost software|mozilla public|((new|simplified|modified) )?bsd( \d clause)?"
         r"|gnu ((lesser|library|affero) )?general public|gnu free documentation) license( mit| expat| isc)?"
         r"( version \d( \d)?\b(( \d{1,2})? [a-z]+ \d{4})?)?( http www apache org licenses| http fsf org"
         r"| (51 franklin|59 temple|675 mass) [^\n]{1,60}?(?= everyone is permitted))? (?=.)")

#: Spellings that count as equal, from the matching guidelines for licence lists.
SPELLINGS = {
    "licence": "license", "licenced": "licensed", "sublicence": "sublicense", "acknowledgement": "acknowledgment",
    "authorised": "authorized", "favour": "favor", "honour": "honor", "organisation": "organization",
    "recognise": "recognize", "merchantibility": "merchantability", "noninfringement": "non infringement",
    "copyright owner": "copyright holder", "percent": "per cent", "whilst": "while", "wilful": "willful",
    "https": "http",
}

#: Notices and short licences by their common identifiers.
NOTICES = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.", """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions of
        the Software.
        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
        THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
        AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
        CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
        DEALINGS IN THE SOFTWARE."""],
    "ISC": ["Licensed under the ISC License.", """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.
        THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
        ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
        DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
        PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION
        WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "GPL-2.0-only": ["This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0-only": ["This work is licensed under the GNU General Public License, version 3."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC0-1.0": ["Licensed under CC0 1.0."],
}


def _without_owners(lower: Column) -> Column:
    named = F.lit(False)
    for sign in ("copyright", "(c)", "©", "all rights"):
        named |= F.contains(lower, F.lit(sign))
    return F.when(named, F.regexp_replace(lower, OWNERS, " ")).otherwise(lower)


def _spelled(letters: Column) -> Column:
    """The same words in their usual spelling."""
    words = F.concat(F.lit(" "), letters, F.lit(" "))
    for other, usual in SPELLINGS.items():
        words = F.replace(words, F.lit(f" {other} "), F.lit(f" {usual} "))
    return F.trim(words)


def _words(lower: Column) -> Column:
    """A lower-case text's words in their usual spelling, with one space between them.

    Whoever a licence names with its contributors becomes "holder".
    """
    words = _spelled(F.trim(F.regexp_replace(lower, r"[^\p{L}\p{N}]+", " ")))
    return F.when(F.contains(lower, F.lit("contributors")), F.regexp_replace(words, HOLDERS, "$1 holder $3")).otherwise(words)


def _lines(lower: Column) -> Column:
    """As _words(), with a bar before and after each line that has words."""
    signs = F.regexp_replace(F.concat(F.lit("\n"), lower, F.lit("\n")), r"[^\p{L}\p{N}\n]+", " ")
    return _spelled(F.trim(F.regexp_replace(signs, r" ?\n[ \n]*", " | ")))


def canonical(text: Column) -> Column:
    """What a licence text says, whatever its title, case, punctuation, owner and spelling."""
    return F.regexp_replace(_words(_without_owners(F.lower(text))), TITLE, "")


def known_licences(spark: SparkSession) -> DataFrame:
    """The licences of NOTICES and of the folder licence_texts as rows (licence, text).

    A file there is named after its licence, with more after a "_" if a licence has several.
    Full GNU texts are the same for "only" and "or later" and count as both. A text that ends
    with directions for its use is also known without them.
    """
    rows = [(name, text) for name, texts in NOTICES.items() for text in texts]
    for file in resources.files("souk.llm").joinpath("licence_texts").iterdir():
        name, text = file.name.removesuffix(".txt").split("_")[0], file.read_text(encoding="utf-8")
        terms = re.split(r"END OF TERMS AND CONDITIONS|ADDENDUM: How to use", text)[0]
        either = re.fullmatch(r"([AL]?GPL|GFDL)-[\d.]+", name)
        rows += [(each, part) for each in ([f"{name}-only", f"{name}-or-later"] if either else [name]) for part in {text, terms}]
    return spark.createDataFrame(rows, "licence string, text string")


def _once(value: Column) -> Column:
    """The value as the output of a generator, so that later uses do not compute it again."""
    return F.explode_outer(F.array(value))


def _telling_words(passages: list[str]) -> list[str]:
    """A few words, in all their spellings, of which every passage has at least one."""
    left, found = [set(p.split()) for p in passages], []
    while left:
        counts = Counter(word for words in left for word in words)
        other = {word: [o for o, usual in SPELLINGS.items() if word in usual.split()] for word in counts}
        # A spelling of several words can be parted by a line break, so it cannot be looked for.
        word = max(counts, key=lambda w: (all(" " not in o for o in other[w]), len(w) > 5, counts[w], len(w), w))
        if any(" " in o for o in other[word]):
            return [""]
        found += [word, *other[word]]
        left = [words for words in left if word not in words]
    return found


def scan_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Name the known licences that each document is or states.

    A text of `known` (licence, text) is found wherever its words stand in a document, or, if
    it has fewer than NOTICE_WORDS words, where they fill one or more whole lines. Returns one
    row per input row: doc_id, licences (sorted array of names, empty if there are none) and
    whole_text (whether the document as a whole is a licence, but for its title and copyright
    lines). Null and empty texts have none. The list of known texts must fit in memory.
    """
    passages = sorted((name, passage) for name, passage in known.select("licence", canonical(F.col("text"))).distinct().collect() if passage)
    # A notice may run over several lines, so a bar may stand between any two of its words.
    alone = lambda passage: rf"\| {passage.replace(' ', r' (?:\| )?')} \|" if passage.count(" ") + 1 < NOTICE_WORDS else None
    listed = F.array(*[F.struct(F.lit(name).alias("licence"), F.lit(passage).alias("passage"), F.lit(alone(passage)).cast("string").alias("alone"))
                       for name, passage in passages]).cast("array<struct<licence:string,passage:string,alone:string>>")
    # Most documents have none of these words and need no further look.
    hopeful = F.lit(False)
    for word in _telling_words([passage for _, passage in passages]):
        hopeful |= F.contains("lower", F.lit(word))
    stated = lambda k: (F.contains("words", k["passage"]) & (k["alone"].isNull() | F.rlike(_lines(_without_owners(F.col("lower"))), k["alone"]))
                        | (F.col("whole") == k["passage"]))
    found = F.transform(F.filter(listed, stated), lambda k: F.struct(k["licence"].alias("licence"), (k["passage"] == F.col("whole")).alias("whole")))
    return (docs.select("doc_id", _once(F.lower("text")).alias("lower"))
            .select("doc_id", _once(F.when(hopeful, F.col("lower"))).alias("lower"))
            .select("doc_id", "lower", _once(F.when(F.col("lower").isNotNull(), _words(F.col("lower")))).alias("words"))
            .select("doc_id", "lower", "words", _once(F.when(F.col("lower").isNotNull(), canonical(F.col("lower")))).alias("whole"))
            .select("doc_id", _once(F.when(F.col("lower").isNotNull(), found)).alias("found"))
            .select("doc_id", F.coalesce(F.array_sort(F.array_distinct("found.licence")), F.array().cast("array<string>")).alias("licences"),
                    F.coalesce(F.exists("found", lambda f: f["whole"]), F.lit(False)).alias("whole_text")))
