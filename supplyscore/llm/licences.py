"""Find licence notices and licence texts by matching statistics against known wording.

The words of all templates form one generalised suffix automaton. A text streams
through it once: after each word the automaton knows the longest run of words, up
to there, that stands in some template. Maximal runs are chained, in template
order, into the share of each template that the text covers.

Openings of notices and whole licence texts have an automaton each, so that a long
match in a whole text does not hide the notice in it. One-line notices are counted
as phrases. Licences share much wording; a label is given only where the covered
words tell its licence from the others.
"""

from __future__ import annotations

import re
from functools import lru_cache
from importlib.resources import files
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame

from supplyscore.llm.corpus import map_texts

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# Short phrases that are counted wherever they stand, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# One-line notices: one of the openings, an article or none, and a name of the licence.
OPENINGS = (
    *(f"{verb} under" for verb in ("licensed", "released", "distributed", "available", "published", "provided", "shared")),
    "terms of", "conditions of", "license", "licence", "license identifier",
)
ARTICLES = ("", "the", "a", "an")
NAMES = {
    "apache-2.0": ["Apache License Version 2", "Apache License v2", "Apache License 2", "Apache Version 2", "Apache v2", "Apache 2"],
    "mit": ["MIT", "Expat License"],
    "bsd": ["BSD", "New BSD", "Modified BSD", "Simplified BSD", "2-Clause BSD", "3-Clause BSD"],
    "isc": ["ISC"],
    "gpl-notice": ["GNU General Public License", "General Public License", "GNU Public License", "GNU GPL", "GNU GPLv2", "GNU GPLv3", "GPL", "GPLv2", "GPLv3"],
    "lgpl-notice": ["GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL", "LGPLv2", "LGPLv3"],
    "agpl-notice": ["GNU Affero General Public License", "GNU AGPL", "AGPL", "AGPLv3"],
    "mpl-2.0": ["Mozilla Public License Version 2", "Mozilla Public License v 2", "Mozilla Public License v2", "Mozilla Public License 2", "MPL 2", "MPL v2"],
    "epl": ["Eclipse Public License", "EPL"],
    "cc0-1.0": ["CC0", "Creative Commons Zero", "Creative Commons CC0"],
    "unlicense": ["Unlicense"],
    "zlib": ["zlib"],
    "cc-by": ["CC BY", "Creative Commons Attribution"],
    "cc-by-sa": ["CC BY-SA", "Creative Commons Attribution-ShareAlike", "Creative Commons Attribution-Share Alike"],
    "cc-by-nd": ["CC BY-ND", "Creative Commons Attribution-NoDerivatives", "Creative Commons Attribution-NoDerivs"],
    "cc-by-nc": ["CC BY-NC", "Creative Commons Attribution-NonCommercial", "Creative Commons Attribution-Non-Commercial"],
    "cc-by-nc-sa": ["CC BY-NC-SA", "Creative Commons Attribution-NonCommercial-ShareAlike", "Creative Commons Attribution-NonCommercial-Share Alike"],
    "cc-by-nc-nd": ["CC BY-NC-ND", "Creative Commons Attribution-NonCommercial-NoDerivatives", "Creative Commons Attribution-NonCommercial-NoDerivs"],
}

# Opening wording of longer notices, with the label given when enough of it is covered.
TEMPLATES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0. You may not use this file except in compliance with the License.",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
# Words of which a run must hold one group to tell the licence. For all others, the run must stand in no other template.
TELLING = {
    "apache-2.0": ["Apache License"],
    "mit": ["a copy of this software", "associated documentation files"],
    "bsd": ["source and binary forms"],
    "mpl-2.0": ["Mozilla Public License", "This Source Code Form"],
}
# Whole texts whose near relatives are not among the templates.
TELLING_WHOLE = {
    "gpl-3.0": ["GNU General Public License Version 3 29 June 2007", "13 Use with the GNU Affero General Public License"],
    "cc-by-sa-4.0": ["Attribution-ShareAlike 4.0 International", "BY-SA Compatible License"],
}
MIN_RUN = 3  # words of a template that must stand together to count
MIN_RUN_WHOLE = 5  # the same for whole texts, which hold many everyday phrases
MIN_COVER = 0.35  # share of a template that a text must cover to get its label


class State(NamedTuple):
    """A state of the automaton: transitions by word, suffix link, longest length, where it ends."""

    next: dict[bytes, int]
    link: int
    length: int
    places: list[tuple[int, int]]  # (template, end word) of its occurrences
    phrases: list[tuple[int, int]]  # (length, phrase) that end every text in this state


def words_of(text: str) -> list[bytes]:
    return WORD.findall(text.encode().lower())


def build_automaton(sequences: list[list[bytes]], phrases: list[list[bytes]]) -> list[State]:
    """The generalised suffix automaton of word sequences, with the phrases marked that end in a state."""
    nexts: list[dict[bytes, int]] = [{}]
    links, lengths, places = [-1], [0], [set()]

    def new(length: int, transitions: dict[bytes, int], link: int) -> int:
        nexts.append(transitions)
        lengths.append(length)
        links.append(link)
        places.append(set())
        return len(nexts) - 1

    def split(p: int, word: bytes) -> int:
        """The state of p's longest string and `word`; cloned where the present one is longer."""
        q = nexts[p][word]
        if lengths[q] == lengths[p] + 1:
            return q
        clone = new(lengths[p] + 1, dict(nexts[q]), links[q])
        links[q] = clone
        while p >= 0 and nexts[p].get(word) == q:
            nexts[p][word] = clone
            p = links[p]
        return clone

    for number, sequence in enumerate([*sequences, *phrases]):
        last = 0
        for end, word in enumerate(sequence):
            if word in nexts[last]:
                last = split(last, word)
            else:
                state, p = new(lengths[last] + 1, {}, 0), last
                while p >= 0 and word not in nexts[p]:
                    nexts[p][word] = state
                    p = links[p]
                links[state] = split(p, word) if p >= 0 else 0
                last = state
            if number < len(sequences):
                places[last].add((number, end + 1))
    by_length = sorted(range(1, len(nexts)), key=lambda s: -lengths[s])
    for s in by_length:
        places[links[s]] |= places[s]
    ends: list[list[tuple[int, int]]] = [[] for _ in nexts]
    for number, phrase in enumerate(phrases):
        s = 0
        for word in phrase:
            s = nexts[s][word]
        ends[s].append((len(phrase), number))
    for s in reversed(by_length):
        ends[s] = ends[s] + ends[links[s]]
    return [State(*x) for x in zip(nexts, links, lengths, map(sorted, places), ends)]


class Library(NamedTuple):
    """Templates by number: labels, lengths and places of telling words; with their automaton."""

    automaton: list[State]
    labels: list[str]
    sizes: list[int]
    telling: list[list[tuple[int, int]]]
    min_run: int


def build_library(templates: dict[str, str], telling: dict[str, list[str]], phrases: list[str], min_run: int) -> Library:
    sequences = [words_of(t) for t in templates.values()]

    def places(label: str, sequence: list[bytes]) -> list[tuple[int, int]]:
        groups = [words_of(group) for group in telling.get(label, [])]
        return [(i, i + len(g)) for g in groups for i in range(len(sequence)) if sequence[i : i + len(g)] == g]

    marks = [places(*pair) for pair in zip(templates, sequences)]
    automaton = build_automaton(sequences, [words_of(p) for p in phrases])
    return Library(automaton, list(templates), [len(s) for s in sequences], marks, min_run)


@lru_cache(maxsize=1)
def one_line_notices() -> dict[str, str]:
    """All one-line notices with their labels."""
    return {
        " ".join(f"{opening} {article} {name}".split()): label
        for label, names in NAMES.items()
        for opening, article, name in product(OPENINGS, ARTICLES, names)
    }


@lru_cache(maxsize=1)
def notice_library() -> Library:
    return build_library(TEMPLATES, TELLING, [*PHRASES, *one_line_notices()], MIN_RUN)


@lru_cache(maxsize=1)
def whole_library() -> Library:
    """The licence texts that lie beside this module, each under its file name."""
    found = sorted(files("supplyscore.llm").joinpath("licence_texts").iterdir(), key=lambda f: f.name)
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in found if f.name.endswith(".txt")}
    return build_library(texts, TELLING_WHOLE, [], MIN_RUN_WHOLE)


class Run(NamedTuple):
    """A maximal match: the word after it, its state and its length."""

    end: int
    state: int
    length: int


def stream(words: list[bytes], library: Library) -> tuple[list[Run], list[tuple[int, int, int]]]:
    """Maximal matches of a text, and (start, length, phrase) of each phrase in it."""
    automaton, min_run = library.automaton, library.min_run
    root = automaton[0].next
    state = length = 0
    phrases: list[tuple[int, int, int]] = []
    runs: list[Run] = []
    for i, word in enumerate(words):
        if not state and word not in root:
            continue
        following = automaton[state].next.get(word)
        if following is None:
            if length >= min_run:
                runs.append(Run(i, state, length))
            while state and word not in automaton[state].next:
                state = automaton[state].link
            length = automaton[state].length
            following = automaton[state].next.get(word)
        if following is None:
            state = length = 0
            continue
        state, length = following, length + 1
        if automaton[state].phrases:
            phrases += [(i - n + 1, n, p) for n, p in automaton[state].phrases if n <= length]
    if length >= min_run:
        runs.append(Run(len(words), state, length))
    return runs, phrases


class Chain(NamedTuple):
    """Runs that follow each other in a text and in a template."""

    told: bool  # whether a run tells the licence from others
    covered: int
    place: int  # word of the template after the last run
    start: int
    end: int


def best_chains(library: Library, runs: list[Run]) -> dict[int, Chain]:
    """The chain that covers most of each template, among those that tell its licence from others.

    A text may hold a template several times, or its words far apart by chance; between two
    runs of a chain lie at most as many words as the template has.
    """
    chains: dict[int, list[Chain]] = {}
    best: dict[int, Chain] = {}
    for end, state, length in runs:
        places = library.automaton[state].places
        alone = len({template for template, _ in places}) == 1
        start, added = end - length, {}
        for template, place in places:
            marks, begin = library.telling[template], place - length
            told = any(begin <= a and b <= place for a, b in marks) if marks else alone
            longest = Chain(told, length, place, start, end)
            for c in chains.get(template, ()):
                new = length - max(0, c.end - start, c.place - begin)
                if new > 0 and start - c.end <= library.sizes[template]:
                    longest = max(longest, Chain(told or c.told, c.covered + new, place, c.start, end))
            added.setdefault(template, []).append(longest)
            if longest.told and longest.covered > best.get(template, longest._replace(covered=0)).covered:
                best[template] = longest
        for template, new in added.items():
            near = [c for c in chains.get(template, ()) if end - c.end <= library.sizes[template]]
            chains[template] = near + new
    return best


class Notices(NamedTuple):
    """Words of a text, (start, phrase) of each phrase found, and the covered share of each known notice or licence text."""

    n_words: int
    phrases: list[tuple[int, int]]
    cover: dict[str, float]


def find_notices(text: str | None) -> Notices:
    """Stream one text through the automata. Null counts as empty.

    A notice inside a whole licence text belongs to that text and is not counted on its own.
    """
    words = words_of(text or "")
    notices, whole = notice_library(), whole_library()
    runs, phrases = stream(words, notices)
    cover: dict[str, float] = {}
    texts: list[Chain] = []

    def inside(start: int) -> bool:
        return any(c.start <= start < c.end for c in texts)

    def add(label: str, share: float) -> None:
        cover[label] = max(cover.get(label, 0.0), share)

    for library, found in ((whole, stream(words, whole)[0]), (notices, runs)):
        for template, chain in best_chains(library, found).items():
            share = chain.covered / library.sizes[template]
            if library is whole or not inside(chain.start):
                add(library.labels[template], share)
            if library is whole and share >= MIN_COVER:
                texts.append(chain)
    names = list(one_line_notices().values())
    longest: dict[int, tuple[int, int]] = {}  # of the names that start alike
    for start, n, phrase in phrases:
        if phrase >= len(PHRASES) and not inside(start):
            longest[start] = max(longest.get(start, (0, 0)), (n, phrase))
    for _, phrase in longest.values():
        add(names[phrase - len(PHRASES)], 1.0)
    return Notices(len(words), [(start, p) for start, _, p in phrases if p < len(PHRASES)], cover)


def summarise(text: str | None) -> tuple:
    found = find_notices(text)
    starts = [start for start, _ in found.phrases]
    names = list(PHRASES.values())
    base = {names[p] for _, p in found.phrases}
    more = {name for name, share in found.cover.items() if share >= MIN_COVER}
    return (
        found.n_words,
        len(starts),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(sorted(base)),
        ",".join(sorted(base | more)),
        float(max(found.cover.values(), default=0.0)),
    )


def scan_licences(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per input row: phrase places, labels, and the best covered share of a known notice.

    `score` is the share of the best covered template, from 0 to 1. Null and empty texts
    have no words and no labels; repeated rows give repeated results; other columns are ignored.
    """
    schema = (
        "n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double"
    )
    return map_texts(docs, key, text, summarise, schema)
