"""Suffix automata over the words of several passages. These run inside tasks.

An automaton is four parallel lists of plain values, so it can be broadcast as it is. For each state
they hold its transitions by word, its suffix link, the length of its longest word sequence, and
the smallest id of a document in which its sequences occur.
"""

from collections.abc import Iterable, Iterator

Automaton = tuple[list[dict[bytes, int]], list[int], list[int], list[int]]


def build_automaton(passages: Iterable[tuple[int, bytes]]) -> Automaton:
    """The automaton of all word sequences within the passages, given as (document id, text).

    It has at most two states per word.
    """
    moves = [{}]
    links = [-1]
    lengths = [0]
    earliest = [0]

    def add_state(state_moves: dict, link: int, length: int, doc_id: int) -> int:
        moves.append(state_moves)
        links.append(link)
        lengths.append(length)
        earliest.append(doc_id)
        return len(moves) - 1

    def exact_step(state: int, word: bytes) -> int:
        """Follow `word`, first splitting the target if it also stands for longer sequences."""
        target = moves[state][word]
        if lengths[target] == lengths[state] + 1:
            return target
        clone = add_state(
            dict(moves[target]), links[target], lengths[state] + 1, earliest[target]
        )
        links[target] = clone
        while state >= 0 and moves[state][word] == target:
            moves[state][word] = clone
            state = links[state]
        return clone

    first_holders: dict[bytes, int] = {}
    for doc_id, text in sorted(passages):
        first_holders.setdefault(text, doc_id)
    for text, doc_id in first_holders.items():
        last = 0
        for word in text.split():
            if word in moves[last]:
                last = exact_step(last, word)
                continue
            state, last = last, add_state({}, 0, lengths[last] + 1, doc_id)
            while state >= 0 and word not in moves[state]:
                moves[state][word] = last
                state = links[state]
            if state >= 0:
                links[last] = exact_step(state, word)
    return moves, links, lengths, earliest


def matching_statistics(
    automaton: Automaton, words: list[bytes], doc_id: int
) -> Iterator[int]:
    """For each word, the length of the longest sequence ending there that an earlier id holds."""
    moves, links, lengths, earliest = automaton
    state = matched = 0
    for word in words:
        while True:
            target = moves[state].get(word)
            if target and earliest[target] < doc_id:
                state, matched = target, matched + 1
                break
            if not state:
                break
            state = links[state]
            matched = lengths[state]
        yield matched


def find_matching_spans(
    automaton: Automaton, text: bytes, doc_id: int, min_words: int
) -> list[list[int]]:
    """The maximal [start, end) word ranges covered by matches of `min_words` words or more."""
    spans = []
    for end, matched in enumerate(
        matching_statistics(automaton, text.split(), doc_id), 1
    ):
        if matched < min_words:
            continue
        if spans and spans[-1][1] >= end - matched:
            spans[-1][1] = end
        else:
            spans.append([end - matched, end])
    return spans
