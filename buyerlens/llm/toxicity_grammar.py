"""A weighted finite-state grammar for detecting abusive clauses.

Tokens are mapped to symbols such as INSULT or TARGET and passed through a composition of five transducers. The first
three detect insults, threats and their targets, and emit ABUSE when a clause matches. The other two down-weight negated
clauses and reported speech. For example, "you are an idiot" scores 2, "you are not an idiot" 0.1 and "she said you
are an idiot" 0.3, while "you should kill the process" does not match.
"""

import re
import string
import unicodedata
from collections.abc import Mapping
from enum import IntEnum
from functools import cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from buyerlens.llm.arrays import struct_array
from buyerlens.llm.transducers import Arc, Transducer
from buyerlens.llm.words import Words, split_tokens

Symbol = IntEnum(
    "Symbol",
    "WORD INSULT INTENT VIOLENCE DEATH TARGET OBJECT OWNER KIN NEGATION BELIEF ONLY SPEAKER REPORT OPEN CLOSE "
    "PAUSE STOP THREAT CURSE ABUSE",
    start=0,
)

# English, German, French and Spanish words for each symbol. Additional insults are learned from labelled data.
WORDS = {
    Symbol.INSULT: """asshole bastard bitch cretin dumbass idiot idiots imbecile jerk moron morons scumbag stupid
        arschloch dummkopf vollidiot abruti connard crétin salaud estúpido gilipollas idiota imbécil""",
    Symbol.INTENT: "deserve go going gonna hope ll should want will werde werden vais vas allons voy vamos",
    Symbol.VIOLENCE: """hurt kill murder punch shoot stab strangle
        erschießen töten umbringen frapper tuer golpear matar""",
    Symbol.DEATH: "die crever morir",
    Symbol.TARGET: "you yourself toi tu eres tú usted",
    # Object pronouns that precede their verb.
    Symbol.OBJECT: "dich dir euch te vous",
    Symbol.OWNER: "your",
    Symbol.KIN: "brother children daughter family father husband kids mother parents sister son wife",
    Symbol.NEGATION: """ain't aren't can't didn't don't isn't never no not wasn't won't wouldn't
        kein keine nicht nie jamais pas nunca""",
    Symbol.BELIEF: "believe call calling say saying think denke glaube crois pense creo pienso",
    Symbol.ONLY: "just only nur seulement solo sólo",
    Symbol.SPEAKER: "i we ich wir je yo",
    Symbol.REPORT: """called claimed quoted said says shouted told wrote
        nannte sagte schrieb disait dit écrit dice dijo escribió""",
    Symbol.OPEN: "“ „ «",
    Symbol.CLOSE: '" ” »',
    Symbol.PAUSE: ", but aber sondern mais pero sino",
    Symbol.STOP: ". ! ? ;",
}

# Scope in tokens: REACH for intents, targets and negations, REPORT_REACH for reported speech, OBJECT_REACH for threats.
REACH, REPORT_REACH, OBJECT_REACH = 4, 10, 3
# Clause weight multipliers.
PILED_UP = 1.5
AIMED_INSULT = 2.0
AIMED_THREAT = 3.0
NEGATED = 0.05
REPORTED = 0.15

# A clause-initial verb is an imperative, so every clause starts with a one-token intent scope.
_IMPERATIVE_WINDOW = 1

MATCH_SCHEMA = "n_clauses long, evidence double"

# Digits and symbols substituted for letters to evade filters.
_LEETSPEAK_MAP = str.maketrans("013457$@", "oieastsa")

_TOKEN = r"""[\pL\pM\pN]+(?:[$@\p{Cf}]+[\pL\pM\pN]+)*(?:['’][tT]\b)?|[.!?;,"“”„«»]"""
# Matches leetspeak, combining, invisible, full-width or mathematical characters, or a letter repeated three times.
_OBFUSCATION_PATTERN = r"[013457$@\pM\p{Cf}ａ-ｚ\x{1D400}-\x{1D7FF}]|" + "|".join(
    3 * letter for letter in string.ascii_lowercase
)
_ABUSIVE = (Symbol.INSULT, Symbol.VIOLENCE, Symbol.DEATH)
_WORD_TO_SYMBOL = {
    word: symbol for symbol, words in WORDS.items() for word in words.split()
}


class _TargetState(NamedTuple):
    """The remaining scope in tokens (``left``), the last ``target``, and whether a threat ``awaits`` its object."""

    left: int = 0
    target: Symbol | None = None
    awaits: bool = False


def _remaining_scope(
    remaining: int,
    symbol: Symbol,
    trigger: Symbol | None = None,
    initial_scope: int = 0,
) -> int:
    """Return the number of tokens left in a trigger's scope. The scope resets at clause boundaries."""
    if symbol == trigger:
        return REACH
    return (
        initial_scope
        if symbol in (Symbol.PAUSE, Symbol.STOP)
        else max(remaining - 1, 0)
    )


def _insult(after_insult: bool, symbol: Symbol) -> Arc:
    is_insult = symbol == Symbol.INSULT
    return Arc(is_insult, symbol, PILED_UP if is_insult and after_insult else 1.0)


def _threat(intent: int, symbol: Symbol) -> Arc:
    rewrites = (
        {Symbol.VIOLENCE: Symbol.THREAT, Symbol.DEATH: Symbol.CURSE} if intent else {}
    )
    return Arc(
        _remaining_scope(intent, symbol, Symbol.INTENT, _IMPERATIVE_WINDOW),
        rewrites.get(symbol, symbol),
    )


def _target(aim: _TargetState, symbol: Symbol) -> Arc:
    """Emit ABUSE for any insult, for a threat whose object is a target, and for a curse whose subject is a target."""
    if (
        aim.awaits
        and symbol in (Symbol.TARGET, Symbol.OBJECT)
        or aim.awaits
        and (aim.target, symbol) == (Symbol.OWNER, Symbol.KIN)
        or (aim.target, symbol)
        in ((Symbol.OBJECT, Symbol.THREAT), (Symbol.TARGET, Symbol.CURSE))
    ):
        return Arc(_TargetState(REACH, Symbol.TARGET), Symbol.ABUSE, AIMED_THREAT)
    if symbol in (Symbol.TARGET, Symbol.OBJECT, Symbol.OWNER):
        return Arc(_TargetState(REACH, symbol, aim.awaits), symbol)
    if symbol == Symbol.THREAT:
        return Arc(_TargetState(OBJECT_REACH, awaits=True), symbol)
    remaining = _remaining_scope(aim.left, symbol)
    next_state = aim._replace(left=remaining) if remaining else _TargetState()
    if symbol == Symbol.INSULT:
        return Arc(next_state, Symbol.ABUSE, AIMED_INSULT if aim.target else 1.0)
    return Arc(next_state, symbol)


def _negation(negation: int, symbol: Symbol) -> Arc:
    """Down-weight negated abuse. A belief verb extends the negation scope, and "not only" cancels it."""
    if negation and symbol in (Symbol.BELIEF, Symbol.ONLY):
        return Arc(REACH if symbol == Symbol.BELIEF else 0, symbol)
    weight = NEGATED if negation and symbol == Symbol.ABUSE else 1.0
    return Arc(_remaining_scope(negation, symbol, Symbol.NEGATION), symbol, weight)


def _reported_speech(state: tuple[int, bool], symbol: Symbol) -> Arc:
    """Down-weight quoted or reported abuse. "I said" opens no scope, since the words are the speaker's own."""
    report_scope, after_speaker = state
    if symbol == Symbol.OPEN or symbol == Symbol.REPORT and not after_speaker:
        return Arc((REPORT_REACH, False), symbol)
    remaining = 0 if symbol in (Symbol.CLOSE, Symbol.STOP) else max(report_scope - 1, 0)
    return Arc(
        (remaining, symbol == Symbol.SPEAKER),
        symbol,
        REPORTED if report_scope and symbol == Symbol.ABUSE else 1.0,
    )


CASCADE = (
    Transducer(False, _insult),
    Transducer(_IMPERATIVE_WINDOW, _threat),
    Transducer(_TargetState(), _target),
    Transducer(0, _negation),
    Transducer((0, False), _reported_speech),
)


@cache
def grammar() -> list[list[Arc]]:
    return reduce(Transducer.then, CASCADE).table(list(Symbol))


def tokenize(texts: pa.Array) -> Words:
    """Split texts into lowercase words and the punctuation used by the grammar. A line break ends a sentence."""
    normalised_texts = pc.replace_substring_regex(
        pc.replace_substring(texts, "\n", " ; "), r'(?:^|[\s(])"', " “"
    )
    tokens = split_tokens(normalised_texts, _TOKEN)
    lowercased = pc.replace_substring(
        pc.utf8_lower(tokens.vocabulary), "’", "'"
    ).dictionary_encode()
    return Words(
        lowercased.dictionary,
        lowercased.indices.to_numpy()[tokens.codes],
        tokens.offsets,
    )


def match_clauses(texts: pa.Array, insult_weights: Mapping[str, float]) -> pa.Array:
    """Return the count and total weight of abusive clauses per text. ``insult_weights`` maps words to weights."""
    tokens = tokenize(texts)
    lexicon = {word: Symbol.INSULT for word in insult_weights} | _WORD_TO_SYMBOL
    lexicon_indices = _lookup_lexicon_indices(tokens.vocabulary, lexicon)[tokens.codes]
    symbols = np.array([*lexicon.values(), Symbol.WORD], np.int8)[lexicon_indices]
    word_weights = np.array([*(insult_weights.get(word, 1.0) for word in lexicon), 1.0])

    # STOP resets the transducer to its start state, so sentences without an insult or a violent word can be skipped.
    bounds = np.union1d(tokens.offsets, np.flatnonzero(symbols == Symbol.STOP))
    trigger_positions = np.flatnonzero(np.isin(symbols, _ABUSIVE))
    sentence_indices = np.unique(
        np.searchsorted(bounds, trigger_positions, "right") - 1
    )
    text_indices = (
        np.searchsorted(tokens.offsets, bounds[sentence_indices], "right") - 1
    )

    transitions = grammar()
    clause_counts = np.zeros(len(texts), np.int64)
    evidence = np.zeros(len(texts))
    for text_index, start, end in zip(
        text_indices.tolist(),
        bounds[sentence_indices].tolist(),
        bounds[sentence_indices + 1].tolist(),
    ):
        state = 0
        for position, symbol in enumerate(symbols[start:end].tolist(), start):
            state, output, weight = transitions[state][symbol]
            if output is Symbol.ABUSE:
                clause_counts[text_index] += 1
                evidence[text_index] += weight * word_weights[lexicon_indices[position]]
    return struct_array(n_clauses=clause_counts, evidence=evidence)


def _lookup_lexicon_indices(
    words: pa.Array, lexicon: Mapping[str, Symbol]
) -> np.ndarray:
    """Return each word's lexicon index, or ``len(lexicon)`` if absent. Also matches obfuscated abuse ("1d1oooot")."""
    indices = (
        pc.index_in(words, pa.array(lexicon.keys()))
        .fill_null(len(lexicon))
        .to_numpy()
        .copy()
    )
    is_obfuscated = pc.match_substring_regex(words, _OBFUSCATION_PATTERN).to_numpy(
        zero_copy_only=False
    )
    candidates = np.flatnonzero(is_obfuscated & (indices == len(lexicon)))
    abusive_lookup = {
        _deobfuscate(word): index
        for index, (word, symbol) in enumerate(lexicon.items())
        if symbol in _ABUSIVE
    }
    indices[candidates] = [
        abusive_lookup.get(_deobfuscate(word), len(lexicon))
        for word in words.take(candidates).to_pylist()
    ]
    return indices


def _deobfuscate(word: str) -> str:
    """Normalise Unicode and leetspeak to lowercase alphanumerics and collapse repeats. Numbers are left unchanged."""
    if word.isdigit():
        return word
    letters = filter(
        str.isalnum,
        unicodedata.normalize("NFKC", word).lower().translate(_LEETSPEAK_MAP),
    )
    return re.sub(r"(.)\1+", r"\1", "".join(letters))
