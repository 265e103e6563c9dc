"""Spelling variants against a comparison of all words, on made-up words."""

import random
from collections import Counter

from paylens.llm.spelling import variant_groups, words_of


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def brute_force(words, shortest, least, times):
    counts = {w: n for w, n in Counter(words).items() if w is not None and len(w) >= shortest and n >= least}
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    form = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: f if f and counts[f] >= times * counts[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items())


def test_variants_equal_brute_force(spark):
    rng, words = random.Random(5), []
    for stem in range(40):
        word = "".join(rng.choice("aeintézÿ×") for _ in range(rng.choice((7, 8, 9, 40))))
        words += [word] * rng.choice((2, 30, 400))
        for _ in range(4):
            at, letter = rng.randrange(len(word)), rng.choice("aeinté")
            edit = rng.choice((word[:at] + word[at + 1:], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1:]))
            words += [edit] * rng.choice((1, 2, 3, 30))
    # A chain of forms, ties, a word whose only neighbour is too short, and nulls.
    words += ["aaaaaaaa"] * 1000 + ["aaaaaaab"] * 100 + ["aaaaaabb"] * 10 + ["aaaaabbb"] * 2
    words += ["ttttttz"] * 2 + ["tttttta"] * 20 + ["ttttttb"] * 20 + ["sixsix"] * 50 + ["sixsixs"] * 2 + [None] * 5
    rng.shuffle(words)
    frame = spark.createDataFrame([(w, "other") for w in words], "word string, form string").repartition(4)
    for shortest, least, times in ((7, 2, 10), (1, 1, 2)):
        found = variant_groups(frame, shortest, least, times)
        assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        assert sorted(map(tuple, found.collect())) == brute_force(words, shortest, least, times)
    assert variant_groups(frame.limit(0)).count() == 0


def test_words_are_runs_of_latin_letters(spark):
    texts = [("ABC déf-ÉT\nx1y", 1), (None, 2), ("", 3), ("123", 4)]
    found = words_of(spark.createDataFrame(texts, "text string, id int"), keep=("id",)).collect()
    assert [(r.id, r.word) for r in found] == [(1, "abc"), (1, "déf"), (1, "Ét"), (1, "x"), (1, "y")]
