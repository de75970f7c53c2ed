import re
from itertools import product

from demandcast.llm.license_rules import license_rules
from demandcast.llm.licenses import PHRASES, scan_licenses

SCHEMA = "score string, doc_id long, text string, words int"

TEXTS = [
    "Licensed under CC BY-NC 4.0.",
    "cc by cc by, and the GNU\nGeneral  Public License, version 3. All rights reserved.",
    "This work is licensed under the GNU General Public License, version 3.",
    "Released under the MIT License. Ähnlich mit Licht.",
    "xcc by ccby cc-bye general public licenses",
    "All rights, reserved",
    "Apache License 2.0 or the Apache License",
    "",
    None,
    "  ... ",
    "É1 word2",
    "all rights reserved " * 3000,
]


def expected(text):
    """Word count and the places of the phrases, by comparing lists of words."""
    small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small)
    places = [
        (i, label)
        for phrase, label in PHRASES.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), sorted({x for _, x in places})


def scan(spark, texts):
    rows = [("a", i, text, 1) for i, text in enumerate(texts)]
    return {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_phrases_equal_a_search_through_the_words(spark):
    found = scan(spark, TEXTS)
    for i, text in enumerate(TEXTS):
        r = found[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == expected(text), text
        assert set(r.base_labels) <= set(r.labels)
        assert 0 <= r.score <= 1


def test_rules_name_the_licence_and_its_version(spark):
    found = scan(spark, TEXTS)
    assert found[0].labels == ["cc-by", "cc-by-nc-4.0"]
    assert found[2].labels == ["gpl", "gpl-3.0"]
    assert found[3].labels == ["mit"]
    assert found[4].labels == []
    # the second name is a finding of its own, the "apache" within the first is not
    assert [x.label for x in found[6].found] == ["apache-2.0", "apache"]


def forms(pattern):
    """Texts that match ``pattern``, with every choice between words and every optional part taken and left out."""
    found = []
    for branch in re.split(r"\|(?![^(]*\))", pattern):
        pieces = re.split(r"(\((?:[^()]|\([^()]*\))*\)\??|\[sc\]|\\\+\?|\\d|\\w\+| \?|\w\?)", branch)
        choices = []
        for piece in pieces:
            if piece.startswith("("):
                choices.append(forms(piece.removesuffix("?")[3:-1]) + [""] * piece.endswith("?"))
            elif piece in ("[sc]", r"\d", r"\w+", r"\+?"):
                choices.append({"[sc]": ["s", "c"], r"\d": ["1"], r"\w+": ["us"], r"\+?": [""]}[piece])
            else:
                choices.append([piece[:-1], piece[:-2]] if piece.endswith("?") else [piece])
        found += ["".join(x) for x in product(*choices)]
    return found


def test_every_form_of_a_rule_has_its_keyword():
    for rule in license_rules():
        for form in forms(rule.pattern):
            assert re.fullmatch(rule.pattern, form), (rule, form)
            assert f" {rule.keyword}" in f" {form}", (rule, form)


def test_other_forms_of_names_are_found(spark):
    found = scan(spark, ["Apache Software License", "Apache Software License, Version 2.0", "FreeBSD license", "Open RAIL"])
    assert [found[i].labels for i in range(4)] == [["apache"], ["apache-2.0"], ["bsd-2-clause"], ["openrail"]]


def test_repeated_rows_missing_ids_and_no_rows(spark):
    rows = [(None, None, "MIT license", 1), (None, 1, "MIT license", 1), (None, 1, "MIT license", None)]
    assert [r.labels for r in scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()] == [["mit"]] * 3
    assert scan_licenses(spark.createDataFrame([], SCHEMA)).count() == 0
