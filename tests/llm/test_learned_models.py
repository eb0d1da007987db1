"""Models learned here are right about rows they were not trained on."""

import random

import numpy as np
import pytest

from ledgerline.llm.rules import judge_documents
from ledgerline.llm.secrets import candidates, find_secrets, generated_findings, patterns, train_network, train_on, window


def test_character_network_tells_new_credentials_from_other_tokens():
    def findings(n, seed):  # made-up credentials
        texts, places, truth = generated_findings(n, seed)
        return np.array([window(t, *p) for t, p in zip(texts, places)]), np.array(truth)

    net = train_network(*findings(3000, 3))
    x, truth = findings(1000, 99)
    found = net.probability(x) >= net.threshold
    assert found[truth].mean() > 0.9
    assert found[~truth].mean() < 0.05


@pytest.fixture(scope="module")
def network():
    texts, places, truth = generated_findings()
    return train_network(np.array([window(t, *p) for t, p in zip(texts, places)]), np.array(truth))


def test_the_threshold_keeps_the_recall_of_uncertain_credentials():
    texts, places, truth = generated_findings()  # made-up credentials
    x, truth = np.array([window(t, *p) for t, p in zip(texts, places)]), np.array(truth)
    truth |= np.random.default_rng(1).random(len(truth)) < 0.1  # some look like other tokens
    net = train_network(x, truth)
    held = (np.arange(len(truth)) % 5 == 0) & truth
    assert (net.probability(x[held]) >= net.threshold).mean() >= 0.97


def test_letter_only_and_short_credentials_are_found(spark, network):
    # Made-up credentials.
    keys = ["key = qVzXbTkWpLmRjHsN", "use GhqZtWxKpVbnRjLmQdXs here", "pwd: x7Kq2ZpW", "login_key: 'Vq8ZkT3xR'"]
    plain = ["the key: another thing", "nothing of interest stands here"]
    rows = [(k, f"some words before {t} and after") for k, t in enumerate(keys + plain)]
    found = find_secrets(spark.createDataFrame(rows, "doc_id long, text string"), network).collect()
    assert {r.doc_id for r in found if "model" in r.spans} == set(range(len(keys)))


def test_every_text_takes_part_in_training(spark):
    # Made-up credentials and other tokens.
    texts = [f"the {word} token = x7Kq2ZpW{k}vB of {word} and page-{k}-of-2030 there" for k, word in enumerate(["north", "south", "east", "west"])]

    def learned(rows):
        net = train_on(spark.createDataFrame([(t,) for t in rows], "text string"))
        return [w.tolist() for w in net.weights()], net.scale, net.threshold

    whole = learned(texts)
    assert learned(texts[::-1]) == whole
    assert all(learned([t for t in texts if t != left_out]) != whole for left_out in texts[:2])


def test_every_generated_credential_is_a_candidate():
    texts, places, truth = generated_findings(2000, 8)
    for text, (_, end), secret in zip(texts, places, truth):
        assert not secret or end in {e for _, e, _ in candidates(text, [])} or patterns(text)


def test_rules_judge_new_documents(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9)))
    rows = []
    for k in range(600):
        bad = k % 3 == 0
        rows.append((k, " ".join(word() + ("#$" if bad and rng.random() < 0.5 else "") for _ in range(rng.randint(60, 90)))))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, 0 if k % 3 == 0 else 2) for k in range(300)] + [(None, 0), (5, None)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in judge_documents(docs, labels).collect()}
    assert len(kept) == 600
    new = [kept[k] == (k % 3 != 0) for k in range(300, 600)]
    assert sum(new) > 0.95 * len(new)
    none = judge_documents(docs, labels.limit(0)).where("kept").count()
    assert none == 600  # without labels there are no rules
