"""Places of credentials found by pattern, counted by hand. All credentials are made up."""

from ledgerline.llm.secrets import patterns


def _found(text):
    return [(kind, text[start:end]) for start, kind, end in patterns(text)]


def test_places_are_counted_in_characters():
    assert patterns("🦊🦊 Password = 'abcd1234' x") == [(3, 0, 23)]
    assert patterns("") == []


def test_lengths_at_their_limits():
    assert _found("token:1234567 token:12345678") == [(0, "token:12345678")]
    assert _found("AKIA" + "B" * 11 + " AKIA" + "B" * 12) == [(1, "AKIA" + "B" * 12)]
    assert _found("a" * 31 + " " + "0f" * 16 + "Z") == [(2, "0f" * 16)]


def test_one_place_can_be_of_several_kinds():
    key = "0123456789abcdef" * 2
    assert _found(f"API_KEY: {key}") == [(0, f"API_KEY: {key}"), (2, key)]
