"""Brute-force versions of the genome jobs, for small tables."""

from __future__ import annotations

from collections import Counter, defaultdict


def twin(text):
    """The reverse complement."""
    return text.translate(str.maketrans("ACGT", "TGCA"))[::-1]


def kmers(sequence, k):
    """Canonical k-mers of a sequence, one for each place."""
    sequence = (sequence or "").upper()
    windows = (sequence[i : i + k] for i in range(len(sequence) - k + 1))
    return [min(x, twin(x)) for x in windows if not x.strip("ACGT")]


def contigs(sequences, k, least):
    """Mean count of each contig."""
    count = {x: n for x, n in Counter(x for s in sequences for x in kmers(s, k)).items() if n >= least}
    both = set(count) | {twin(x) for x in count}
    begin, end, following, found, seen = defaultdict(list), defaultdict(list), {}, {}, set()
    for x in both:
        begin[x[:-1]].append(x)
        end[x[1:]].append(x)
    for x in both:
        if len(begin[x[1:]]) == len(end[x[1:]]) == 1 and begin[x[1:]][0] not in (x, twin(x)):
            following[x] = begin[x[1:]][0]

    def spell(chain):
        return chain[0] + "".join(x[-1] for x in chain[1:])

    for x in [*(both - set(following.values())), *both]:  # what the first ones don't reach is a ring
        if x in seen:
            continue
        chain = [x]
        while following.get(chain[-1], x) != x:
            chain.append(following[chain[-1]])
        seen.update(chain)
        ring = chain[-1] in following
        ways = [chain, [twin(y) for y in reversed(chain)]]
        text = min(spell(way[i:] + way[:i]) for way in ways for i in range(len(way) if ring else 1))
        found[text] = sum(count[min(y, twin(y))] for y in chain) / len(chain)
    return found


def screened(reads, references, k):
    """Rows of the screening report for ``(run, sequence)`` reads."""
    holders = defaultdict(set)
    for name, sequence in references.items():
        for x in kmers(sequence, k):
            holders[x].add(name)
    total, belonging, sole = Counter(), Counter(), Counter()
    for run, sequence in reads:
        total[run] += 1
        hits = Counter(name for x in set(kmers(sequence, k)) for name in holders.get(x, ()))
        best = [name for name, n in hits.items() if n == max(hits.values())] or [None]
        for name in best:
            belonging[run, name] += 1
            sole[run, name] += len(best) == 1
    return {(run, name, n, sole[run, name], n / total[run]) for (run, name), n in belonging.items()}


def clusters(references, k):
    """Rows of the strain report for a dictionary of sequences."""
    sets = {name: set(kmers(s, k)) for name, s in references.items()}
    label = {name: name for name in references}
    for _ in references:
        for a in references:
            for b in references:
                if sets[a] & sets[b] and 2 * len(sets[a] & sets[b]) >= len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    members = lambda name: [x for x in references if label[x] == label[name]]
    return {(n, label[n], len(members(n)), min(members(n), key=lambda x: (-len(references[x]), x))) for n in references}
