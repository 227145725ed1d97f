"""Wrapper induction: infer the union-free regular expression that generates a set of pages.

The first page is the initial wrapper. Each subsequent page is aligned with it, and every mismatch
generalises the wrapper (Crescenzi, Mecca and Merialdo, "RoadRunner", 2001):

* if either side repeats the tokens that were just matched, they become a repeated group;
* otherwise both sides are searched for the nearest match, and everything skipped to reach it
  becomes optional;
* text nodes that differ at the same position become a slot.

The expression has no alternation, so alignment never backtracks. Token streams are well nested, so
alignment runs one tree level at a time: first on the children of all roots, then on the children of
all elements aligned to the same position. There is no limit on repeat length or lookahead distance;
the cost of a search is roughly proportional to the length of the region it resolves.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import count, islice

from areascore.llm.html_tokens import TEXT_TAG, Node

# Tags that form a list with their adjacent siblings even if they have no class.
LIST_ITEMS = frozenset({"article", "li", "p"})


@dataclass(slots=True, eq=False)
class Term:
    """A position in the wrapper, with its aligned ``nodes`` from all pages and its child groups."""

    nodes: list[Node]
    groups: list["Group"] = field(default_factory=list)

    @property
    def is_slot(self) -> bool:
        """Whether this is a text term whose value varies across its nodes."""
        return any(node.text != self.nodes[0].text for node in self.nodes)

    def __str__(self) -> str:
        tag, classes = self.nodes[0].token
        if tag == TEXT_TAG:
            return "#TEXT" if self.is_slot else self.nodes[0].text
        return f"<{'.'.join([tag, *classes])}>{''.join(map(str, self.groups))}</{tag}>"


@dataclass(slots=True, eq=False)
class Group:
    """A sequence of terms that occurs once, unless it is optional, repeated or both."""

    terms: list[Term]
    optional: bool = False
    repeated: bool = False

    def matches(self, nodes: Sequence[Node], start: int) -> bool:
        return start + len(self.terms) <= len(nodes) and all(
            term.nodes[0].token == nodes[pos].token
            for pos, term in enumerate(self.terms, start)
        )

    def take(self, nodes: Sequence[Node], start: int) -> int:
        """Bind the matching nodes from ``start`` onwards and return the next unconsumed index."""
        while True:
            for pos, term in enumerate(self.terms, start):
                term.nodes.append(nodes[pos])
            start += len(self.terms)
            following = nodes[start : start + len(self.terms)]
            if not (
                self.repeated and _runs_match(_get_last_nodes(self.terms), following)
            ):
                return start

    def __str__(self) -> str:
        body = "".join(map(str, self.terms))
        if self.repeated:
            return f"({body}){'*' if self.optional else '+'}"
        return f"({body})?" if self.optional else body


def infer_wrapper(pages: Sequence[Node]) -> Term:
    """Infer a wrapper from page roots, binding every node of every page to exactly one term."""
    stack = [root := Term(list(pages))]
    while stack:
        term = stack.pop()
        term.groups = [Group([Term([child])]) for child in term.nodes[0].children]
        for node in term.nodes[1:]:
            term.groups = _align(term.groups, node.children)
        term.groups = _merge_list_items(term.groups)
        stack.extend(
            subterm
            for _, subterm in iter_child_terms(term)
            if subterm.nodes[0].tag != TEXT_TAG
        )
    return root


def iter_child_terms(term: Term) -> Iterator[tuple[Group, Term]]:
    """Iterate over the direct children of ``term`` as ``(group, child)`` pairs."""
    return ((group, child) for group in term.groups for child in group.terms)


def _align(wrapper: list[Group], nodes: Sequence[Node]) -> list[Group]:
    """Generalise a sequence of groups to also match ``nodes``, and bind the nodes to its terms."""
    aligned, pending, pos = [], wrapper[::-1], 0
    # The cached nearest match stays valid until either side advances past it.
    groups_left, match_pos = len(pending), -1
    while pending or pos < len(nodes):
        if pending and pending[-1].matches(nodes, pos):
            aligned.append(pending.pop())
            pos = aligned[-1].take(nodes, pos)
            continue
        preceding = _get_last_nodes(_get_repeat_candidates(aligned, len(aligned)))[::-1]
        if size := _tandem_repeat_length(preceding, nodes[pos : pos + len(preceding)]):
            pending.append(_merge_repeats(aligned, pending, size))
        elif size := _tandem_repeat_length(
            preceding, _get_last_nodes(_get_repeat_candidates(pending, len(preceding)))
        ):
            aligned.append(_merge_repeats(aligned, pending, size))
        else:
            if len(pending) < groups_left or pos > match_pos:
                groups_left, match_pos = _find_nearest_match(pending, nodes, pos)
            if pos == len(nodes) or 0 < groups_left < len(pending):
                aligned.append(pending.pop())
                aligned[-1].optional = True
            else:
                aligned.append(Group([Term([nodes[pos]])], optional=True))
                pos += 1
    return aligned


def _find_nearest_match(
    pending: list[Group], nodes: Sequence[Node], pos: int
) -> tuple[int, int]:
    """Find the match that skips the fewest groups and nodes.

    Returns the remaining group count and the node index, or ``(0, len(nodes))`` if nothing matches.
    """
    for lookahead in (4**power for power in count(1)):
        by_first_token = {}
        for group_offset, group in enumerate(islice(reversed(pending), lookahead)):
            tokens = tuple(term.nodes[0].token for term in group.terms)
            by_first_token.setdefault(tokens[0], {}).setdefault(tokens, group_offset)
        candidates = (
            (group_offset, node_offset)
            for node_offset, node in enumerate(nodes[pos : pos + lookahead])
            for group_offset in by_first_token.get(node.token, {}).values()
            if pending[-1 - group_offset].matches(nodes, pos + node_offset)
        )
        end_offsets = len(pending), len(nodes) - pos
        group_offset, node_offset = min(candidates, key=sum, default=end_offsets)
        if group_offset + node_offset < lookahead or max(end_offsets) <= lookahead:
            return len(pending) - group_offset, pos + node_offset


def _tandem_repeat_length(preceding: Sequence[Node], following: Sequence[Node]) -> int:
    """Return the length of the shortest suffix of ``preceding`` that starts ``following``, or 0."""
    for size in range(1, min(len(preceding), len(following)) + 1):
        endpoints_match = _runs_match(
            (preceding[-size], preceding[-1]), (following[0], following[size - 1])
        )
        if endpoints_match and _runs_match(preceding[-size:], following[:size]):
            return size
    return 0


def _merge_repeats(aligned: list[Group], pending: list[Group], size: int) -> Group:
    """Pop the last ``size`` aligned groups and their repeats on both stacks into a repeated group."""
    repeat_unit = [aligned.pop() for _ in range(size)][::-1]
    terms = [group.terms[0] for group in repeat_unit]
    for stack, ordered_terms in ((aligned, terms[::-1]), (pending, terms)):
        while _runs_match(
            _get_last_nodes(ordered_terms),
            _get_last_nodes(_get_repeat_candidates(stack, size)),
        ):
            for term in ordered_terms:
                term.nodes += stack.pop().terms[0].nodes
    return Group(terms, repeat_unit[0].optional, repeated=True)


def _merge_list_items(wrapper: list[Group]) -> list[Group]:
    """Merge runs of list items that caused no mismatch because they are equally long on all pages."""
    merged, pending = [], wrapper[::-1]
    while pending:
        merged.append(pending.pop())
        tag, classes = merged[-1].terms[0].nodes[0].token
        neighbours = (
            _get_last_nodes(_get_repeat_candidates(stack, 1))
            for stack in (merged, pending)
        )
        if (classes or tag in LIST_ITEMS) and _tandem_repeat_length(*neighbours):
            merged.append(_merge_repeats(merged, pending, 1))
    return merged


def _get_repeat_candidates(stack: list[Group], max_terms: int) -> list[Term]:
    """Return the topmost terms that can form a tandem repeat: one optional or a run of required."""
    terms = []
    for group in stack[: -max_terms - 1 : -1]:
        if group.repeated or (terms and (group.optional or stack[-1].optional)):
            break
        terms.append(group.terms[0])
    return terms


def _get_last_nodes(terms: Sequence[Term]) -> list[Node]:
    return [term.nodes[-1] for term in terms]


def _runs_match(first: Sequence[Node], second: Sequence[Node]) -> bool:
    """Return whether two node sequences can be occurrences of the same group."""
    return len(first) == len(second) and all(map(_start_tags_match, first, second))


def _start_tags_match(one: Node, other: Node) -> bool:
    """Return whether two elements' tags match along their first children until either is a leaf."""
    while one.token == other.token:
        if not (one.children and other.children):
            return True
        one, other = one.children[0], other.children[0]
    return False
