"""Token ids, quality and toxicity of single texts, whatever surrounds them."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np
import tokenizers

from lakeward.llm.decontamination import Passages
from lakeward.llm.quality import passages
from lakeward.llm.texts import Texts
from lakeward.llm.tokens import Tokenizer
from lakeward.llm.toxicity import train_toxicity


def test_ids_equal_the_reference_encoder_s():
    folder = os.environ["TOKENIZER_DIR"]
    ours = Tokenizer.load(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    plain = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    space = " " * 1_200_000
    texts = [None, "", "It's <|endoftext|> 12é", "a" + space + "b", space, "x\n" + "\t" * 20_000 + "\n  y" + " " * 30_000 + "!", " " * 12_000 + "\x1c z"]
    for text in texts:
        ids = plain.encode(text or "", add_special_tokens=False).ids
        assert ours.encode(text).tolist() == ids and ours.count(text) == len(ids)


def test_passages_do_not_depend_on_neighbouring_texts():
    alone = passages(Texts.of(["Hi"]))[0]
    for before in ("x", "X.", "\n", "é", "", None):
        rows, first = passages(Texts.of([before, "Hi", ""]))
        assert np.array_equal(rows[first[1] : first[2]], alone)


def test_swapped_terms_score_alike(spark):
    """The made-up labels blame one group; the penalty takes that back, also for a long list of terms."""
    said = [("zorb folk are awful", 1), ("zorb folk went home", 1), ("quin folk are awful", 1), ("quin folk went home", 0), ("a lovely day", 0)] * 12
    labelled = spark.createDataFrame(said, "text string, label int")
    both = Texts.of(["zorb folk went home", "quin folk went home"])
    for more in ((), tuple(f"group{i}" for i in range(120))):
        fair = train_toxicity(labelled, identity_terms=("zorb", "quin", *more)).score(both)
        assert abs(fair[0] - fair[1]) < 0.1
    unfair = train_toxicity(labelled, fairness=0.0, identity_terms=("zorb", "quin")).score(both)
    assert unfair[0] - unfair[1] > 0.3


def test_repeated_characters_take_bounded_memory():
    items = Passages.of([1, 2], ["Fill in: " + "_" * 60 + " here, please, with care", "_" * 50], 0.05)
    text = Texts.of(["x" * 100 + "_" * 160_000, "fill in: " + "_" * 60 + " here, please, with care"])
    tracemalloc.start()
    found = list(items.regions(text))
    assert tracemalloc.get_traced_memory()[1] < 500 << 20
    tracemalloc.stop()
    assert {(t, i) for t, i, _, _ in found} >= {(0, 1), (1, 0), (1, 1)}
