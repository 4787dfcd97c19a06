"""What attribution must give, stated for one search and game at a time.

For checking the Spark plans on small logs; it shares no code with them.
Rows are (datekey, udid, sessionid, query, ts, gameid, click, remain).
"""

from itertools import groupby


def kept_flags(rows):
    """(click, remain) of each game of each search: the strongest click, then the strongest remain."""
    found = {}
    for *search, game, click, remain in rows:
        flags = found.setdefault(tuple(search), {})
        flags[game] = max(flags.get(game, (0, 0)), (click, remain))
    return found


def chains(kept):
    """Lists of searches, newest first: a clicked or a session's newest search, then unclicked ones."""

    def newest_first(search):
        *session, query, ts = search
        return str(session), -ts, query is not None, query or ""

    for _, session in groupby(sorted(kept, key=newest_first), key=lambda search: str(list(search[:3]))):
        chain = []
        for search in session:
            if chain and any(click for click, _ in kept[search].values()):
                yield chain
                chain = []
            chain.append(search)
        yield chain


def credit(kept, chain, place, game):
    """(numshow, numclick, numremain) of a game for the search at `place` of its chain, or None."""
    shown = [i for i, search in enumerate(chain) if game in kept[search]]
    if shown[0] == 0 and kept[chain[0]][game][0]:
        return (min(len(shown), 2), *kept[chain[0]][game])
    newer = [i for i in shown if i <= place]
    return (1, *kept[chain[newer[-1]]][game]) if newer else None


def attribute(rows):
    kept = kept_flags(rows)
    found = []
    for chain in chains(kept):
        games = {game for search in chain for game in kept[search]}
        for place, (datekey, udid, sessionid, query, ts) in enumerate(chain):
            for game in games:
                if counts := credit(kept, chain, place, game):
                    found.append((udid, sessionid, query, str(ts), game, *counts, datekey))
    return found


def positions(rows):
    """(pos, chain, clicked) of each search; both numbers count from 1 within a session."""
    kept = kept_flags(rows)
    found, counted = {}, {}
    for chain in chains(kept):
        before = counted.get(chain[0][:3], 0)
        for place, search in enumerate(chain):
            found[search] = (before + place + 1, before + 1, any(click for click, _ in kept[search].values()))
        counted[chain[0][:3]] = before + len(chain)
    return found
