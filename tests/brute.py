"""Brute-force Python versions of the graph metrics, for small test graphs."""

from __future__ import annotations

from collections import Counter, defaultdict, deque


def vertices(edges):
    return sorted({x for e in edges for x in e})


def total_degree(edges):
    d = Counter()
    for s, t in edges:
        d[s] += 1
        d[t] += 1
    return d


def simple_nbrs(edges):
    nb = defaultdict(set)
    for s, t in edges:
        if s != t:
            nb[s].add(t)
            nb[t].add(s)
    return nb


def k_shell(edges, verts=None):
    verts = set(verts if verts is not None else vertices(edges))
    alive = set(verts)
    cur = list(edges)
    label = {v: 0 for v in verts}
    k = 1
    while alive:
        d = Counter()
        for s, t in cur:
            d[s] += 1
            d[t] += 1
        gone = {v for v in alive if d[v] < k}
        alive -= gone
        for v in alive:
            label[v] = k
        cur = [(s, t) for s, t in cur if s in alive and t in alive]
        k += 1
    return label


def coreness(edges):
    nb = simple_nbrs(edges)
    verts = vertices(edges)
    deg = {v: len(nb[v]) for v in verts}
    core = {}
    remaining = set(verts)
    k = 0
    while remaining:
        k = max(k, min(deg[v] for v in remaining))
        stack = [v for v in remaining if deg[v] <= k]
        while stack:
            v = stack.pop()
            if v not in remaining:
                continue
            remaining.discard(v)
            core[v] = k
            for u in nb[v]:
                if u in remaining:
                    deg[u] -= 1
                    if deg[u] <= k:
                        stack.append(u)
    return core


def components(edges, verts=None):
    verts = verts if verts is not None else vertices(edges)
    parent = {v: v for v in verts}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for s, t in edges:
        a, b = find(s), find(t)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for v in verts:
        groups[find(v)].append(v)
    return {v: min(g) for g in groups.values() for v in g}


def triangles(edges):
    nb = simple_nbrs(edges)
    t = Counter()
    for v in vertices(edges):
        ns = sorted(nb[v])
        for i, a in enumerate(ns):
            for b in ns[i + 1:]:
                if b in nb[a]:
                    t[v] += 1
    return {v: t[v] for v in vertices(edges)}


def clustering(edges):
    t = triangles(edges)
    d = total_degree(edges)
    nb = simple_nbrs(edges)
    out = {}
    for v in vertices(edges):
        dv, sv = d[v], len(nb[v])
        c = 2 * t[v] / (dv * (dv - 1)) if dv >= 2 else 0.0
        s = 2 * t[v] / (sv * (sv - 1)) if sv >= 2 else 0.0
        out[v] = (dv, t[v], c, s)
    return out


def pagerank(edges, reset=0.15, iters=2000, tol=1e-13):
    verts = vertices(edges)
    outd = Counter(s for s, _ in edges)
    r = {v: reset for v in verts}
    for _ in range(iters):
        inc = Counter()
        for s, t in edges:
            inc[t] += r[s] / outd[s]
        new = {v: reset + (1 - reset) * inc[v] for v in verts}
        delta = max(abs(new[v] - r[v]) for v in verts)
        r = new
        if delta < tol:
            break
    total = sum(r.values())
    return {v: r[v] * len(verts) / total for v in verts}


def distances_to(edges, target):
    rev = defaultdict(list)
    for s, t in edges:
        rev[t].append(s)
    dist = {target: 0}
    q = deque([target])
    while q:
        x = q.popleft()
        for y in rev[x]:
            if y not in dist:
                dist[y] = dist[x] + 1
                q.append(y)
    return dist


def max_flow(cap, s, t):
    """Edmonds-Karp on a dict {(u, v): capacity}."""
    res = defaultdict(int)
    adj = defaultdict(set)
    for (u, v), c in cap.items():
        res[(u, v)] += c
        adj[u].add(v)
        adj[v].add(u)
    flow = 0
    if s == t:
        return 0
    while True:
        prev = {s: None}
        q = deque([s])
        while q and t not in prev:
            x = q.popleft()
            for y in adj[x]:
                if y not in prev and res[(x, y)] > 0:
                    prev[y] = x
                    q.append(y)
        if t not in prev:
            return flow
        path, y = [], t
        while prev[y] is not None:
            path.append((prev[y], y))
            y = prev[y]
        b = min(res[e] for e in path)
        for u, v in path:
            res[(u, v)] -= b
            res[(v, u)] += b
        flow += b
