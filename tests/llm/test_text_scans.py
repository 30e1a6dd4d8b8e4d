"""Scans of single texts against plain Python versions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import re
import struct
from datetime import datetime

import pytest
import tiktoken
from pyspark.sql import functions as F

from marquee.llm import byte_pairs, decontamination, license_rules, licenses, pseudonyms, url_filter

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TEXTS = [
    None, "", "   ", "a", "Licensed under the Apache License, Version 2.0. All rights reserved.",
    "GNU General Public License, version 3. cc by CC-BY 4.0 cc by", "it's  we'll\n\n\tx ²½ ٣٤ é \x85a\xa0b",
    "한국어 텍스트 🎉🎉 <|endoftext|>", "ab" * 5000 + "c", "word " * 30_000, "same text", "same text",
]


def words(text):
    return WORD.findall((text or "").translate(LOWER))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "clash", 1.0) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, found string, score double")


def test_license_phrases_stand_where_their_words_do(docs):
    rows = docs.select("doc_id", licenses.license_notices(F.col("text")).alias("n")).collect()
    for doc_id, notices in rows:
        own, places = words(TEXTS[doc_id]), []
        for phrase, label in licenses.PHRASES.items():
            parts = phrase.split()
            places += [(label, i) for i in range(len(own)) if own[i : i + len(parts)] == parts]
        assert notices.n_words == len(own)
        assert sorted((p.label, p.first) for p in notices.phrases) == sorted(places)


def test_an_earlier_rule_hides_what_lies_inside_its_place(docs):
    row = docs.where("doc_id = 4").select(licenses.license_notices(F.col("text")).alias("n")).first()
    assert [(d.label, d.first) for d in row.n.detections] == [("apache-2.0", 0), ("reserved", 8)]
    assert len(licenses.signatures()) > 200


def licenses_in(text):
    own = words(text)
    found = licenses.detect(" ".join(own).encode(), {w.encode() for w in own}, licenses.signatures())
    return {rule.label for _, _, rule, _ in found}


NOTICES = {
    "SPDX-License-Identifier: MIT": {"mit"},
    "SPDX-License-Identifier: GPL-2.0-or-later OR BSD-3-Clause": {"gpl-2.0", "bsd-3-clause"},
    "SPDX-License-Identifier: BSD-3-Clause-Clear": {"bsd-3-clause-clear"},
    "This crate is Apache-2.0.": {"apache-2.0"},
    "Licence: GPLv3": {"gpl-3.0"},
    "The file is under the GPL.": {"gpl"},
    "Released under MPL 2.0": {"mpl-2.0"},
    "Licensed under the Mozilla Public License": {"mpl"},
    "GNU Free Documentation License, Version 1.2": {"gfdl-1.2"},
    "Creative Commons Attribution 4.0 International License": {"cc-by-4.0"},
    "Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported": {"cc-by-nc-sa-3.0"},
    "Creative Commons Namensnennung 4.0": {"cc-by-4.0"},
    "https://creativecommons.org/licenses/by-sa/4.0/": {"cc-by-sa-4.0"},
    "You may obtain a copy of the License at\n\n    http://www.apache.org/licenses/LICENSE-2.0": {"apache-2.0"},
    "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated "
    'documentation files (the "Software"), to deal\nin the Software without restriction, including without limitation '
    "the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell": {"mit"},
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
    "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your "
    "option) any later version.": {"lgpl-2.1"},
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
    "later version.": {"gpl-3.0"},
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 3. Neither the name of the copyright holder nor the names of its contributors may be "
    "used to endorse or promote products derived from this software": {"bsd", "bsd-3-clause"},
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS "
    'PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES': {"isc"},
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": {"mpl-2.0"},
    "This is free and unencumbered software released into the public domain.": {"unlicense"},
    "Voiture au GPL, Apache 2.0.48, mit 0 Punkten, zero, an open library in general": set(),
}


def test_usual_license_notices_get_the_label_of_their_license():
    assert {text: licenses_in(text) for text in NOTICES} == NOTICES


def test_every_license_name_and_identifier_is_found():
    for spdx_id in license_rules.SPDX_IDS:
        assert licenses_in(f"SPDX-License-Identifier: {spdx_id}") == {spdx_id.lower()}
    for family, (_, _, short, versions) in license_rules.FAMILIES.items():
        for version in versions.split() if short else ():
            assert licenses_in(f"{short.upper()}-{version}") == {f"{family}-{version}"}


def test_a_license_name_inside_a_longer_one_is_not_reported():
    for lead in ("", "Licensed under the ", "See the "):
        assert licenses_in(f"{lead}GNU Lesser General Public License 3") == {"lgpl-3.0"}
        assert licenses_in(f"{lead}GNU Lesser General Public License v2.1") == {"lgpl-2.1"}
        assert licenses_in(f"{lead}GNU Affero General Public License 3") == {"agpl-3.0"}
        assert licenses_in(f"{lead}GNU General Public License 3") == {"gpl-3.0"}
    both = "GNU General Public License 3 or GNU Lesser General Public License 3"
    assert licenses_in(both) == {"gpl-3.0", "lgpl-3.0"}


def test_ids_equal_those_of_a_published_encoder_and_decode_to_the_text(spark, docs):
    ranks = byte_pairs.default_ranks()
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    known = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    encode, decode = byte_pairs.byte_pair_encoder(spark, ranks), byte_pairs.byte_pair_decoder(spark, ranks)
    coded = docs.select("text", encode("text").alias("coded")).select("text", "coded.*", decode("coded.ids").alias("back"))
    for text, ids, decoded, back in coded.collect():
        assert list(struct.unpack(f"<{len(ids) // 4}I", ids)) == known.encode_ordinary(text or "")
        assert bytes(back) == bytes(decoded) == (text or "").encode()


def luhn(number):
    digits = [int(d) for d in reversed(number)]
    return sum(d if i % 2 == 0 else (d * 2 - 9 if d > 4 else d * 2) for i, d in enumerate(digits)) % 10 == 0


def test_personal_data_gets_pseudonyms(spark):
    # All personal data here is made up for the test.
    text = "a.b@mail.example.com 4539578763621486 84.251.36.42 1979-02-28 +1 (499) 555-6503 password=5de7010ac6 "
    left = "4539578763621487 1979-02-30 version 2.0"
    rows = [(1, text + left, "x"), (2, "again a.b@mail.example.com, 28.02.1979", "x"), (3, None, None), (4, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pseudonymised string")
    out = {r.doc_id: r for r in pseudonyms.replace_personal_data(docs, "key", found="found").collect()}
    assert out[3].text is None and out[4].text == "" and out[1].pseudonymised == "x"
    assert out[1].text.endswith(left)
    found = {f.kind: f for f in out[1].found}
    assert set(found) == {"email", "card", "ip", "date", "phone", "secret"}
    for kind, f in found.items():
        assert f.value != f.pseudonym and f.value not in out[1].text
        assert re.fullmatch(pseudonyms.PATTERNS[kind], f.pseudonym)
    assert luhn(found["card"].pseudonym)
    again = {f.kind: f.pseudonym for f in out[2].found}
    assert again["email"] == found["email"].pseudonym
    assert again["date"] == ".".join(reversed(found["date"].pseudonym.split("-")))


def test_secrets_of_any_length_and_keyword_case_are_replaced_whole(spark):
    # All secrets here are made up for the test.
    values = ["a1B2" * 51, "x9/Y" * 5_000 + "-end", "5de7010ac6"]
    heads = ["token=", "API_KEY=", "SECRET=", "Password: ", "apiKey: '"]
    rows = [(head, value) for head in heads for value in values]
    docs = spark.createDataFrame([(h, v, f"set {h}{v}, then") for h, v in rows], "head string, value string, text string")
    hidden = {}
    for r in pseudonyms.replace_personal_data(docs, "key", found="found").collect():
        assert [f.kind for f in r.found] == ["secret"]
        start, end = f"set {r.head}", ", then"
        assert r.text.startswith(start) and r.text.endswith(end)
        new = r.text[len(start) : -len(end)]
        assert len(new) == len(r.value) and r.value[-9:] != new[-9:] and r.value[:9] != new[:9]
        hidden.setdefault(r.value, set()).add(new)
    assert [len(hidden[v]) for v in values] == [1, 1, 1]


def test_dates_are_read_in_either_order_and_written_back_in_it(spark):
    # All dates here are made up for the test.
    forms = {"1990-12-25": "%Y-%m-%d", "12/25/1990": "%m/%d/%Y", "25/12/1990": "%d/%m/%Y", "25.12.1990": "%d.%m.%Y",
             "25-12-1990": "%d-%m-%Y"}
    rows = [(v, f"le {v}, puis 31/02/1990 et 13/13/1990") for v in forms]
    out = pseudonyms.replace_personal_data(spark.createDataFrame(rows, "value string, text string"), "key", found="found")
    days = set()
    for r in out.collect():
        assert [(f.kind, f.value) for f in r.found] == [("date", r.value)]
        assert r.text == f"le {r.found[0].pseudonym}, puis 31/02/1990 et 13/13/1990"
        days.add(datetime.strptime(r.found[0].pseudonym, forms[r.value]))
    assert len(days) == 1 and days != {datetime(1990, 12, 25)}


def test_national_phone_numbers_are_replaced_and_other_numbers_stay(spark):
    # All phone numbers here are made up for the test.
    phones = [
        "06 12 34 56 78", "06.12.34.56.78", "0612345678", "0171 2345678", "030/1234567", "(089) 123 45 67",
        "01712345678", "020 7946 0958", "07700 900123", "612 345 678", "612 34 56 78", "91 123 45 67", "612345678",
        "0049 171 2345678", "555-123-4567", "(555) 123-4567",
    ]
    others = ["1 612 345 678", "612 345 678 901", "612 345 678,50", "12 345 678", "version 2.0.1", "2019 2020 2021", "00012345"]
    docs = spark.createDataFrame([(v, f"tel. {v}, x") for v in phones + others], "value string, text string")
    for r in pseudonyms.replace_personal_data(docs, "key", found="found").collect():
        assert [(f.kind, f.value) for f in r.found] == ([("phone", r.value)] if r.value in phones else [])
        for f in r.found:
            assert r.text == f"tel. {f.pseudonym}, x" and f.pseudonym != f.value
            assert re.sub(r"\d", "0", f.pseudonym) == re.sub(r"\d", "0", f.value)
            assert re.fullmatch(pseudonyms.PATTERNS["phone"], f.pseudonym)


def test_a_permuted_number_meets_no_other(spark):
    numbers = spark.range(75 * 487).select(
        pseudonyms.permuted_number(F.col("id"), F.lit(75), F.lit(487), "key").alias("n")
    )
    assert numbers.distinct().count() == numbers.where("n between 0 and 75 * 487 - 1").count() == 75 * 487


def test_the_longest_site_rule_decides(spark):
    urls = {
        "https://a.example.org/en/12?q=1": ("block", "example.org/en/1"), "https://EXAMPLE.org/en/2": ("allow", "org/"),
        "http://x.com/de/1": ("block", "com/de/"), "http://xcom/de/1": ("allow", None), "http://x.org": ("allow", None),
        "https://www.casino-win.example.net/en/4": ("block", None), "no scheme": ("allow", None), None: ("allow", None),
        "": ("allow", None), "http://x.com/de/" + "a" * 50_000: ("block", "com/de/"),
    }
    pages = spark.createDataFrame([(u, "clash") for u in urls], "url string, host string")
    judged = {r.url: (r.verdict, r.rule) for r in url_filter.judge_urls(pages).collect()}
    assert judged == urls
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_benchmark_windows_are_found_word_for_word(spark):
    passage = [f"w{i % 17}x{i}" for i in range(40)]
    items = {1: " ".join(passage), 2: "only Five, words stand here", 3: None, 10: " ".join(passage[5:25]), 4: ""}
    texts = [
        None, "", "nothing of it", "x " * 200 + " ".join(passage[3:17]).upper() + " y",
        "only five words stand here only five words stand here", " - ".join(passage), " ".join(passage[:12]),
        *[f"copy {i} " + " ".join(passage[10:30]) for i in range(50)],
    ]
    windows = {}
    for item, text in items.items():
        own = words(text)
        for i in range(max(1, len(own) - 12) if own else 0):
            windows.setdefault(tuple(own[i : i + 13]), set()).add(str(item))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    for block_words in (1, 1_000_000):
        for doc_id, _, hits in decontamination.benchmark_hits(docs, benchmark, block_words=block_words).collect():
            own, hit, found = words(texts[doc_id]), set(), set()
            for window, owners in windows.items():
                for i in range(len(own) - len(window) + 1):
                    if tuple(own[i : i + len(window)]) == window:
                        hit.update(range(i, i + len(window)))
                        found |= owners
            assert (hits.n_words, hits.n_hit, hits.items) == (len(own), len(hit), sorted(found))
            if hit:
                assert words(hits.cleaned) == [w for i, w in enumerate(own) if i not in hit]


def test_benchmark_items_without_an_id_are_one_item(spark):
    items = [(None, "one two three"), (None, "four five six"), (7, "one two three four")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame([(1, "one two three four five six"), (2, "four five six")], "doc_id long, text string")
    found = {r.doc_id: r.hits["items"] for r in decontamination.benchmark_hits(docs, benchmark).collect()}
    assert found == {1: ["", "7"], 2: [""]}


def test_jobs_run_on_tables_with_nulls_and_repeats(spark, odd_dir):
    for job in (licenses.license_report, decontamination.contamination_report, byte_pairs.token_digests,
                pseudonyms.pseudonymise_documents):
        rows = job(spark, odd_dir)
        assert rows.count() == spark.read.parquet(f"{odd_dir}/documents.parquet").count()
    digests = byte_pairs.token_digests(spark, odd_dir).select("doc_id", "decoded_sha256").collect()
    texts = dict(spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect())
    assert all(d == hashlib.sha256((texts[i] or "").encode()).hexdigest() for i, d in digests)
