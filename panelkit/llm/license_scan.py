"""License scan: ordered signature rules over the words of whole texts.

A text is reduced to its lower-cased words joined by single blanks. Every rule belongs to a license and has
a keyword; its regular expression only runs where the keyword occurs. Detections that lie inside a longer
one of at least the same priority are dropped, so the "general public license" in "gnu lesser general
public license" doesn't count as one of its own. The three base phrases are always reported.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.words import ALNUM, LOWER, annotate
from panelkit.sources.tables import read_table

#: Phrases whose every occurrence counts, and their labels.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: label: (keyword, the license's name as it stands in text). Versions may be written with or without a dot.
LICENSES = {
    "mit": ("mit", r"mit license|mit x11 license|expat license"),
    "mit-0": ("mit", r"mit no attribution( license)?"),
    "apache": ("apache", r"apache (software )?license"),
    "apache-1.1": ("apache", r"apache (software )?license (version |v)?1 1"),
    "apache-2.0": ("apache", r"apache (software )?license (version |v)?2( 0)?"),
    "gpl": ("gener", r"(gnu )?general public license"),
    "gpl-2.0": ("gener", r"(gnu )?general public license (version |v)2( 0)?"),
    "gpl-3.0": ("gener", r"(gnu )?general public license (version |v)3( 0)?"),
    "lgpl": ("gener", r"(gnu )?(lesser|library) general public license"),
    "lgpl-2.1": ("gener", r"(gnu )?lesser general public license (version |v)2 1"),
    "lgpl-3.0": ("gener", r"(gnu )?lesser general public license (version |v)3( 0)?"),
    "agpl": ("affero", r"(gnu )?affero general public license"),
    "agpl-3.0": ("affero", r"(gnu )?affero general public license (version |v)3( 0)?"),
    "gfdl": ("documentation", r"(gnu )?free documentation license"),
    "bsd": ("bsd", r"bsd( style| type)? license"),
    "bsd-2-clause": ("bsd", r"(bsd 2 clause|2 clause bsd|simplified bsd|freebsd)( license)?"),
    "bsd-3-clause": ("bsd", r"(bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)( license)?"),
    "bsd-4-clause": ("bsd", r"(bsd 4 clause|4 clause bsd|original bsd)( license)?"),
    "0bsd": ("bsd", r"(0bsd|zero clause bsd)( license)?"),
    "mpl": ("mozilla", r"mozilla public license"),
    "mpl-1.1": ("mozilla", r"mozilla public license (version |v)?1 1"),
    "mpl-2.0": ("mozilla", r"mozilla public license (version |v)?2( 0)?"),
    "epl-1.0": ("eclipse", r"eclipse public license( (version |v)?1( 0)?)?"),
    "epl-2.0": ("eclipse", r"eclipse public license (version |v)?2( 0)?"),
    "cddl-1.0": ("distribution", r"common development and distribution license( (version |v)?1( 0)?)?"),
    "cpl-1.0": ("common", r"common public license( (version |v)?1( 0)?)?"),
    "eupl-1.2": ("european", r"european union public licen[cs]e( (version |v)?1 2)?"),
    "osl-3.0": ("open software", r"open software license( (version |v)?3( 0)?)?"),
    "afl-3.0": ("academic", r"academic free license( (version |v)?3( 0)?)?"),
    "artistic-1.0": ("artistic", r"artistic license( (version |v)?1( 0)?)?"),
    "artistic-2.0": ("artistic", r"artistic license (version |v)?2( 0)?"),
    "isc": ("isc", r"isc license"),
    "zlib": ("zlib", r"zlib( libpng)? license"),
    "bsl-1.0": ("boost", r"boost software license( (version |v)?1( 0)?)?"),
    "busl-1.1": ("business", r"business source license( (version |v)?1 1)?"),
    "sspl-1.0": ("server side", r"server side public license( (version |v)?1( 0)?)?"),
    "elastic-2.0": ("elastic", r"elastic license( (version |v)?2( 0)?)?"),
    "unlicense": ("unlicense", r"(the )?unlicense"),
    "wtfpl": ("what the", r"do what the fuck you want to public license"),
    "cc0-1.0": ("cc0", r"(creative commons )?cc0( 1 0)?( universal)?"),
    "cc-by": ("creative", r"creative commons attribution( (license|([1-4]) [05])( international)?)?"),
    "cc-by-sa": ("creative", r"creative commons attribution share ?alike"),
    "cc-by-nc": ("creative", r"creative commons attribution non ?commercial"),
    "cc-by-nd": ("creative", r"creative commons attribution no ?deriv(ative)?s"),
    "cc-by-nc-sa": ("creative", r"creative commons attribution non ?commercial share ?alike"),
    "cc-by-nc-nd": ("creative", r"creative commons attribution non ?commercial no ?deriv(ative)?s"),
    "python-2.0": ("python", r"python (software foundation )?license( (version |v)?2( 0)?)?"),
    "php-3.01": ("php", r"php license( (version |v)?3 01)?"),
    "ruby": ("ruby", r"ruby license"),
    "openssl": ("openssl", r"openssl license"),
    "postgresql": ("postgresql", r"postgresql license"),
    "ofl-1.1": ("font", r"(sil )?open font license( (version |v)?1 1)?"),
    "ncsa": ("ncsa", r"(university of illinois )?ncsa open source license"),
    "ms-pl": ("microsoft", r"microsoft public license"),
    "ms-rl": ("microsoft", r"microsoft reciprocal license"),
    "odbl-1.0": ("database", r"open database license( (version |v)?1( 0)?)?"),
    "odc-by-1.0": ("data commons", r"open data commons attribution license"),
    "pddl-1.0": ("dedication", r"public domain dedication and license"),
    "w3c": ("w3c", r"w3c software( notice and)? license"),
    "ecl-2.0": ("educational", r"educational community license( (version |v)?2( 0)?)?"),
    "upl-1.0": ("universal", r"universal permissive license( (version |v)?1( 0)?)?"),
    "vim": ("vim", r"vim license"),
}

#: (priority, score, form): how a license is named, from an unmistakable tag to a bare mention.
FORMS = (
    (4, 1.0, r"spdx license identifier {tag}"),
    (3, 0.9, r"(licensed|released|distributed|available|published|covered) (to you )?under (the )?(terms (and conditions )?of )?(the )?({name})"),
    (2, 0.8, r"(see|read|accompanying|subject to|governed by|terms of|copy of) (the )?({name})"),
    (1, 0.6, r"({name})"),
)
#: (label, priority, score, keyword, pattern) of grants and warranty texts that name no license.
TEXTS = (
    ("mit", 3, 0.9, "hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", 3, 0.9, "hereby granted", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", 3, 0.9, "redistribution", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", 3, 0.9, "endorse", r"neither the name of( [^ ]+){1,12} may be used to endorse or promote products"),
    ("zlib", 3, 0.9, "warranty", r"this software is provided as is without any express or implied warranty"),
    ("gpl", 3, 0.9, "redistribute", r"you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("unlicense", 3, 0.9, "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("public-domain", 2, 0.7, "public domain", r"(placed|released|dedicated) (in|into|to) the public domain"),
    ("proprietary", 2, 0.7, "all rights", r"all rights reserved"),
    ("proprietary", 2, 0.8, "confidential", r"proprietary and confidential|confidential and proprietary"),
)
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@lru_cache(maxsize=1)
def signature_rules() -> list[tuple[str, list[tuple[str, int, float, re.Pattern]]]]:
    """The rules (label, priority, score, expression) of every keyword."""
    rules: dict[str, list] = {}
    for label, (keyword, name) in LICENSES.items():
        for priority, score, form in FORMS:
            tag = re.escape(" ".join(_WORD.findall(label)))
            # a tag names its license without the keyword
            gate = "spdx" if "{tag}" in form else keyword
            rules.setdefault(gate, []).append((label, priority, score, form.format(tag=tag, name=name)))
    for label, priority, score, keyword, pattern in TEXTS:
        rules.setdefault(keyword, []).append((label, priority, score, pattern))
    return [(keyword, [(a, b, c, re.compile(rf"(?<![^ ])(?:{d})(?![^ ])")) for a, b, c, d in own]) for keyword, own in rules.items()]


#: One of these stands in every text that a rule fits.
GATES = (b"licen", b"bsd", b"clause", b"cc0", b"creative", b"attribution", b"hereby", b"redistribut", b"endorse",
         b"warranty", b"domain", b"rights", b"confidential")


def scan(text: str) -> tuple[list[tuple[int, str]], list[tuple[int, int, str, float]]]:
    """Base places (first word, label) and the rules' detections (start, end, label, score) in ``text``.

    ``text`` is lower-cased words joined by blanks. Detections are character spans in it. Only a blank ends a
    word: other Unicode spaces count as letters.
    """
    base, word, at = [], 0, 0
    for start, label in sorted((m.start(), label) for phrase, label in BASE_PHRASES.items()
                               for m in re.finditer(rf"(?<![^ ]){phrase}(?![^ ])", text)):
        word, at = word + text.count(" ", at, start), start
        base.append((word, label))
    found = [(m.start(), -m.end(), -priority, label, score) for keyword, rules in signature_rules() if keyword in text
             for label, priority, score, rule in rules for m in rule.finditer(text)]
    kept, reach = [], {priority: 0 for priority, _, _ in FORMS}  # how far kept detections of each priority go
    for start, end, priority, label, score in sorted(found):
        if all(reach[p] < -end for p in reach if p >= -priority):
            kept.append((start, -end, label, score))
            reach[-priority] = -end
    return base, kept


def _judge(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
    lettered, rows = np.where(ALNUM[data], LOWER[data], np.uint8(0x20)).tobytes(), []
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        words, base, found = lettered[a:b].split(), [], []
        text = b" ".join(words)
        if any(gate in text for gate in GATES):
            base, found = scan(text.decode())
        labels = {label for _, label in base}
        rows.append((len(words), len(base), base[0][0] if base else None, base[-1][0] if base else None, ",".join(sorted(labels)),
                     ",".join(sorted(labels | {x[2] for x in found})), max([0.5 * bool(base), *(x[3] for x in found)])))
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64())
    return [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]


def find_licenses(documents: DataFrame, keep: list[str]) -> DataFrame:
    """(document, n_words, n_base, first_word, last_word, base_labels, labels, score) of every document.

    Null and empty texts have no words and no places, null positions, empty labels and score 0. Repeated rows are each
    scanned. ``score`` is that of the surest detection.
    """
    return annotate(documents, keep, _judge, "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")


def license_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licenses named or quoted in every document."""
    found = find_licenses(read_table(spark, base_dir, "documents"), ["doc_id"])
    return found.select(F.col("document.doc_id"), *found.columns[1:])
