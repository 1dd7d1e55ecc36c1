"""Find licence notices in documents.

Short notices name a licence after words such as "released under the" or
"SPDX-License-Identifier:"; they are found word by word in a tree of all usual
spellings of licence names and versions, and the longest spelling counts. Lists
such as "MIT or Apache-2.0" are followed to their end. Notices are in English.

Long notices may be edited a little, so they are compared with templates. Word windows as long as a template slide over each text. MinHash bands of a
window's shingles retrieve templates; the share of the template's shingles that
the text around the window really holds decides. A window that overlaps a
notice as far as the step allows agrees with its template on at least 0.7 of
the shingles; with bands of two values, ten bands then miss one in 800, and
several windows see each notice. Of templates that match one place, the one with
the most agreement counts. Where a long notice also names its licence, that name
and version hold.

Words are runs of ASCII letters and digits and of characters beyond ASCII,
lower-cased (A-Z). Null and empty texts match nothing. Repeated documents are
judged row by row.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetdoc.llm.words import ALPHANUMERIC, WordTable, mix, pieces, utf8

SHINGLE, CONTAINMENT = 5, 0.8
BANDS, BAND_ROWS = 10, 2

# Standard notices of common licences, as their texts ask to be quoted.
TEMPLATES = {
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR '
        "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License."),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions"),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met"),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation"),
    "BSD-3-Clause": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission"),
    "BSD-4-Clause": (
        "All advertising materials mentioning features or use of this software must display the following "
        "acknowledgement"),
    "0BSD": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted."),
    "BSL-1.0": (
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
        'and accompanying documentation covered by this license (the "Software") to use, reproduce, display, '
        "distribute, execute, and transmit the Software, and to prepare derivative works of the Software"),
    "Zlib": (
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
        "held liable for any damages arising from the use of this software. Permission is granted to anyone to use "
        "this software for any purpose, including commercial applications, and to alter it and redistribute it freely"),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, "
        "for any purpose, commercial or non-commercial, and by any means."),
    "CC0-1.0": (
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
        "this work"),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
}

# What stands before a licence's name, and between the names of a list.
LEADS = ["under", "under either", "under either of", "under both", "under terms of", "terms of", "conditions of",
         "subject to", "governed by", "covered by", "spdx license identifier", "license"]
ARTICLES, LINKS = ["the", "a", "an"], ["and", "or", "and or"]
VERBS = ["licensed", "released", "distributed", "redistributed", "available", "published", "provided", "shared", "offered"]


def _spelled(*parts: str) -> list[str]:
    """All texts made of one choice of each part; choices are divided by ``|``."""
    return [" ".join(" ".join(x).split()) for x in product(*(part.split("|") for part in parts))]


def _numbers(version: str) -> str:
    """Spellings of a version, as words without punctuation."""
    plain = version.replace(".", " ")
    short = [plain, plain.removesuffix(" 0")] if plain.endswith(" 0") else [plain]
    return "|".join(lead + x for x in short for lead in ("", "v", "v ", "version "))


def license_names() -> dict[str, str]:
    """Licences by the usual spellings of their names, in lower-cased words."""
    names: dict[str, str] = {}

    def add(label: str, *parts: str) -> None:
        names.update(dict.fromkeys(_spelled(*parts), label))

    later = "or later|or newer|or any later version|or later version|or at your option any later version"
    for label, kind, versions in (
            ("GPL", "", "1.0 2.0 3.0"), ("LGPL", "lesser|library", "2.0 2.1 3.0"), ("AGPL", "affero", "1.0 3.0")):
        short = label.lower()
        full = "|".join(_spelled("gnu|", kind, "general public license", f"|{short}|gnu {short}"))
        full += f"|gnu {short}|{short}|gnu {short} license|{short} license"
        add(label, full)
        for version in versions.split():
            numbers = _numbers(version)
            between = "|as published by the free software foundation|as published by the free software foundation either"
            joined = "|".join(f"{short}{x}" for x in numbers.split("|") if x[0] == "v" and x[1].isdigit())
            for ending, rest in (("", "|only"), ("-or-later", later)):
                add(f"{label}-{version}{ending}", full, between, numbers, "|of the license", rest)
                add(f"{label}-{version}{ending}", "gnu|", joined, "|license", rest)
                add(f"{label}-{version}{ending}", numbers, rest, "of the", full)
    for version in ("1.1", "1.2", "1.3"):
        for ending, rest in (("", "|only"), ("-or-later", later + "|or any later version published by the free software foundation")):
            add(f"GFDL-{version}{ending}", "gnu free documentation license|gnu fdl|gfdl|gnu free documentation license gfdl",
                _numbers(version), rest)
    add("GFDL", "gnu free documentation license|gnu fdl|gfdl")

    words = {"BY": "attribution", "NC": "noncommercial|non commercial", "SA": "sharealike|share alike",
             "ND": "noderivatives|noderivs|no derivatives|no derivs"}
    for kind in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND", "BY-ND-NC", "SA", "NC", "ND", "NC-SA", "ND-NC"):
        marks = kind.split("-")
        label = "CC-BY-NC-ND" if kind == "BY-ND-NC" else f"CC-{kind}"
        full = "|".join(_spelled("creative commons|cc", *(words[x] for x in marks)))
        full += "|" + "|".join(_spelled("creative commons|cc", " ".join(marks).lower() + "|" + "".join(marks).lower()))
        add(label, full)
        for version in ("1.0", "2.0", "2.1", "2.5", "3.0", "4.0"):
            add(f"{label}-{version}", full, "|license|international|unported", _numbers(version))
    add("CC0-1.0", "cc0|creative commons zero|creative commons cc0|cc zero|creative commons public domain dedication",
        "|license|universal", "|" + _numbers("1.0"))
    add("CC", "creative commons license|creative commons licenses")

    # Licences without versions, and then those with them.
    for label, spellings in {
            "MIT": "mit license|mit licenses|mit x11 license|x11 license|expat license|mit expat license|mit license mit",
            "MIT-0": "mit 0|mit no attribution license|mit no attribution",
            "BSD": "bsd license|bsd style license|berkeley software distribution license|bsd licenses",
            "0BSD": "0bsd|0bsd license|zero clause bsd license|bsd zero clause license|0 clause bsd license",
            "BSD-2-Clause": "2 clause bsd|two clause bsd|bsd 2 clause|simplified bsd|freebsd license|bsd two clause",
            "BSD-3-Clause": "3 clause bsd|three clause bsd|bsd 3 clause|new bsd|modified bsd|revised bsd|bsd three clause",
            "BSD-4-Clause": "4 clause bsd|four clause bsd|bsd 4 clause|original bsd|old bsd|bsd four clause",
            "ISC": "isc license|internet systems consortium license", "Unlicense": "unlicense|unlicense license",
            "WTFPL": "wtfpl|do what the fuck you want to public license", "Zlib": "zlib license|zlib libpng license",
            "NCSA": "university of illinois ncsa open source license|ncsa license|ncsa open source license",
            "PostgreSQL": "postgresql license", "Ruby": "ruby license", "PHP": "php license",
            "OpenSSL": "openssl license", "Vim": "vim license", "Beerware": "beerware license|beer ware license"}.items():
        add(label, spellings)
    for label, versions, spellings in (
            ("Apache", "1.0 1.1 2.0", "apache license|apache software license|apache|asl|apache public license"),
            ("MPL", "1.0 1.1 2.0", "mozilla public license|mpl|mozilla public license mpl"),
            ("EPL", "1.0 2.0", "eclipse public license|epl|eclipse public license epl"),
            ("EUPL", "1.0 1.1 1.2", "european union public licence|european union public license|eupl"),
            ("CDDL", "1.0 1.1", "common development and distribution license|cddl|common development and distribution license cddl"),
            ("CPL", "1.0", "common public license|cpl"), ("BSL", "1.0", "boost software license|boost license"),
            ("Artistic", "1.0 2.0", "artistic license|perl artistic license"), ("AFL", "2.1 3.0", "academic free license|afl"),
            ("OSL", "1.0 2.0 2.1 3.0", "open software license|osl"), ("OFL", "1.0 1.1", "sil open font license|open font license|ofl|sil ofl"),
            ("PSF", "2.0", "python software foundation license|psf license|python license"),
            ("MS-PL", "", "microsoft public license|ms pl"), ("MS-RL", "", "microsoft reciprocal license|ms rl"),
            ("BUSL", "1.1", "business source license|busl"), ("SSPL", "1.0", "server side public license|sspl"),
            ("ODbL", "1.0", "open database license|odbl|open data commons open database license"),
            ("ODC-By", "1.0", "open data commons attribution license|odc by"),
            ("PDDL", "1.0", "open data commons public domain dedication and license|pddl"),
            ("CeCILL", "1.0 2.0 2.1", "cecill|cecill license|cecill free software license agreement")):
        add(label, "|".join(x for x in spellings.split("|") if x != "apache"))
        for version in versions.split():
            add(f"{label}-{version}", spellings, _numbers(version), "|license")
    return names


# Names that are common words or institutions too: no article may stand before them.
BARE = {"mit": "MIT", "isc": "ISC", "bsd": "BSD", "apache": "Apache", "zlib": "Zlib"}

_SEEDS = np.random.default_rng(3).integers(1, 1 << 63, BANDS * BAND_ROWS, dtype=np.uint64)


def band_keys(shingles: np.ndarray, steps: dict[int, int]) -> dict[int, np.ndarray]:
    """Keys of each band (rows) for windows of each width in shingles, every ``steps[width]``."""
    keys: dict[int, list[np.ndarray]] = {width: [] for width in sorted(steps) if width <= len(shingles)}
    for number, seed in enumerate(_SEEDS):
        # An odd factor orders the hashed shingles anew; its upper half will do.
        values, span = ((shingles * (seed | np.uint64(1))) >> np.uint64(32)).astype(np.uint32), 1
        for width, rows in keys.items():
            # The minimum of each ``span`` neighbours; two of them cover a window.
            while span * 2 <= width:
                values = np.minimum(values[:-span], values[span:])
                span *= 2
            rest, step = width - span, steps[width]
            low = np.minimum(values[:len(values) - rest:step], values[rest::step]).astype(np.uint64)
            if number % BAND_ROWS == 0:
                rows.append(low + np.uint64(number << 32))
            else:
                rows[-1] = mix(rows[-1]) ^ low
    return {width: np.stack(rows) for width, rows in keys.items()}


def _template_index(templates: dict[str, str]) -> dict[int, tuple]:
    """Templates by window width: names, shingle sets, and sorted keys with their owners."""
    data, bounds = utf8(pa.array(list(templates.values())))
    table = WordTable(data, bounds, ALPHANUMERIC)
    if (table.counts < SHINGLE).any():
        raise ValueError(f"a template needs at least {SHINGLE} words")
    owner, shingles = table.shingles(SHINGLE)
    groups: dict[int, list[tuple[str, np.ndarray, np.ndarray]]] = {}
    for row, name in enumerate(templates):
        own = shingles[owner == row]
        groups.setdefault(len(own), []).append((name, np.unique(own), band_keys(own, {len(own): 1})[len(own)][:, 0]))
    out = {}
    for width, group in groups.items():
        keys = np.concatenate([x[2] for x in group])
        order = np.argsort(keys)
        out[width] = ([x[0] for x in group], [x[1] for x in group], keys[order],
                      np.repeat(np.arange(len(group)), BANDS)[order])
    return out


def _word_hashes(phrases: list[str]) -> list[list[int]]:
    data, bounds = utf8(pa.array(phrases))
    table = WordTable(data, bounds, ALPHANUMERIC)
    return [x.tolist() for x in np.split(table.hashes, table.first[1:-1])]


class NameTree:
    """Spellings of licence names as a tree of word hashes, and the words around them."""

    def __init__(self, names: dict[str, str]):
        self.full = self._tree(names)
        self.all = self._tree(names | BARE)
        self.leads = sorted((tuple(x) for x in _word_hashes(LEADS + ["under the terms of", "under the terms and conditions of"])),
                            key=len, reverse=True)
        self.starts = np.unique(np.array([x[0] for x in self.leads], dtype=np.uint64))
        self.articles, self.verbs = ({x[0] for x in _word_hashes(words)} for words in (ARTICLES, VERBS))
        self.links = sorted((tuple(x) for x in _word_hashes(LINKS)), key=len, reverse=True)
        self.license = _word_hashes(["license"])[0][0]

    @staticmethod
    def _tree(names: dict[str, str]) -> dict:
        root: dict = {}
        both = names | {x.replace("license", "licence"): label for x, label in names.items()}
        for words, label in zip(_word_hashes(list(both)), both.values(), strict=True):
            node = root
            for word in words:
                node = node.setdefault(word, {})
            node[None] = label
        return root

    def name_at(self, words: list[int], at: int) -> tuple[str, int] | None:
        """The longest name that starts at a word, after an article or not, and its end."""
        article = at < len(words) and words[at] in self.articles
        node, found = self.full if article else self.all, None
        for place in range(at + article, len(words)):
            node = node.get(words[place])
            if node is None:
                break
            if None in node:
                found = node[None], place + 1
        return found

    def search(self, table: WordTable):
        """Text, licence, and first and last word of each short notice."""
        for at in np.flatnonzero(np.isin(table.hashes, self.starts)).tolist():
            text = int(np.searchsorted(table.first, at, "right")) - 1
            words = table.hashes[at:min(at + 64, table.first[text + 1])].tolist()
            lead = next((x for x in self.leads if tuple(words[:len(x)]) == x), None)
            if lead is None:
                continue
            if lead == (self.license,) and len(words) > 1:
                # A heading or field, not a word of the sentence.
                gap = table.data[table.ends[at]:table.starts[at + 1]].tobytes()
                if b":" not in gap and b"\n" not in gap:
                    continue
            found, first = self.name_at(words, len(lead)), at
            if at > table.first[text] and int(table.hashes[at - 1]) in self.verbs:
                first = at - 1
            while found:
                name, end = found
                yield text, name, first, at + end - 1
                at += end
                words = table.hashes[at:min(at + 64, table.first[text + 1])].tolist()
                link = next((x for x in self.links if tuple(words[:len(x)]) == x), ())
                found, first = self.name_at(words, len(link)), at + len(link)


def _notices(table: WordTable, index: dict[int, tuple], names: NameTree):
    """Text, licence, containment, and first and last word of each notice, long and short ones put together."""
    short: dict[int, dict[tuple[str, int], list]] = {}
    for text, name, first, last in names.search(table):
        # "under the terms of" is seen at both of its leads; the first one counts.
        short.setdefault(text, {}).setdefault((name, last), [text, name, 1.0, first, last])
    taken: dict[int, list[tuple[int, int]]] = {}
    for text, name, share, first, last, _ in sorted(_matches(table, index), key=lambda x: -x[5]):
        if any(first <= b and a <= last for a, b in taken.get(text, ())):
            continue
        taken.setdefault(text, []).append((first, last))
        named = [x for x in short.get(text, {}).values() if first <= x[4] and x[3] <= last]
        for notice in named:
            notice[2:] = share, min(first, notice[3]), max(last, notice[4])
        if not named:
            yield text, name, share, first, last
    for notices in short.values():
        yield from notices.values()


def _matches(table: WordTable, index: dict[int, tuple]):
    """Text, template name, containment, first and last word, and number of agreeing shingles of each long notice."""
    if len(table.hashes) < SHINGLE:
        return
    shingles = table.window_hashes(SHINGLE)
    known = np.unique(np.concatenate([x for _, sets, _, _ in index.values() for x in sets]))
    # Most shingles are in no template; their upper bits tell.
    maybe = np.zeros(1 << 16, dtype=bool)
    maybe[known >> np.uint64(48)] = True
    hits = np.flatnonzero(maybe[shingles >> np.uint64(48)])
    hits = hits[np.isin(shingles[hits], known)]
    texts, counts = np.unique(np.searchsorted(table.first, hits, "right") - 1, return_counts=True)
    for text, count in zip(texts.tolist(), counts.tolist(), strict=True):
        # A template needs this share of its shingles in the text at least.
        steps = {width: max(1, width // 8) for width in index if count >= CONTAINMENT * width}
        if steps:
            own = shingles[table.first[text]:max(table.first[text], table.first[text + 1] - SHINGLE + 1)]
            for name, share, first, last, agreeing in _matches_of_text(own, index, steps):
                yield text, name, share, table.first[text] + first, table.first[text] + last, agreeing


def _matches_of_text(shingles: np.ndarray, index: dict[int, tuple], steps: dict[int, int]):
    for width, found in band_keys(shingles, steps).items():
        (names, sets, keys, holders), step = index[width], steps[width]
        place = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
        _, window = np.nonzero(keys[place] == found)
        seen: dict[int, int] = {}
        for at in (np.unique(window) * step).tolist():
            for number in {int(h) for h in holders[np.isin(keys, found[:, at // step])]}:
                # Look as far around the window as a notice that retrieved it may reach.
                low = max(at - width // 2, seen.get(number, 0))
                high = min(at + width + width // 2, len(shingles))
                held = np.flatnonzero(np.isin(shingles[low:high], sets[number])) + low
                if len(held) == 0:
                    continue
                held = held[held < held[0] + width + width // 4 + 1]
                agreeing = len(np.unique(shingles[held]))
                if agreeing >= CONTAINMENT * len(sets[number]):
                    seen[number] = held[-1] + 1
                    yield names[number], agreeing / len(sets[number]), held[0], held[-1] + SHINGLE - 1, agreeing


def find_notices(docs: DataFrame, templates: dict[str, str] | None = None, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """One row per notice: document id, ``license``, ``containment``, and its byte range in the text."""
    shared = docs.sparkSession.sparkContext.broadcast(
        (_template_index(templates or TEMPLATES), NameTree(license_names())))
    kind = docs.schema[doc_id].dataType.simpleString()

    def scan(batches):
        for rows, data, bounds in pieces(batches, "text"):
            table = WordTable(data, bounds, ALPHANUMERIC)
            found = list(_notices(table, *shared.value))
            if found:
                text, name, share, first, last = (np.array(x) for x in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id").take(pa.array(text)), pa.array(name.tolist()), pa.array(share),
                     pa.array(table.starts[first] - bounds[text]), pa.array(table.ends[last] - bounds[text])],
                    ["id", "license", "containment", "start", "end"])

    return docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInArrow(
        scan, f"id {kind}, license string, containment double, start bigint, end bigint"
    ).withColumnRenamed("id", doc_id)
