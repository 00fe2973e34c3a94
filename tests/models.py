"""Plain-Python models of the graph algorithms, for small inputs."""

import heapq
from collections import defaultdict, deque

INF = float("inf")


def pagerank_model(vertices, edges, tol=0.001, reset=0.15):
    out = defaultdict(list)
    for s, d in edges:
        out[s].append(d)
    rank = {v: reset for v in vertices}
    delta = {v: reset for v in vertices}
    while True:
        sums = defaultdict(float)
        sent = False
        for v in vertices:
            if delta[v] > tol and out[v]:
                sent = True
                share = delta[v] / len(out[v])
                for d in out[v]:
                    sums[d] += share
        if not sent:
            return rank
        delta = {v: (1 - reset) * sums[v] if v in sums else 0.0 for v in vertices}
        for v in vertices:
            rank[v] += delta[v]


def components_model(vertices, edges):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d in edges:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for v in vertices:
        groups[find(v)].append(v)
    label = {}
    for members in groups.values():
        m = min(members)
        for v in members:
            label[v] = m
    return label


def hops_model(vertices, edges, source):
    adj = defaultdict(list)
    for s, d in edges:
        adj[s].append(d)
    dist = {v: INF for v in vertices}
    if source not in dist:
        return dist
    dist[source] = 0.0
    q = deque([source])
    while q:
        u = q.popleft()
        for w in adj[u]:
            if dist[w] == INF:
                dist[w] = dist[u] + 1
                q.append(w)
    return dist


def dijkstra_model(vertices, edges, source):
    adj = defaultdict(list)
    for s, d, w in edges:
        if w is not None:
            adj[s].append((d, float(w)))
    dist = {v: INF for v in vertices}
    if source not in dist:
        return dist
    dist[source] = 0.0
    heap = [(0.0, source)]
    while heap:
        du, u = heapq.heappop(heap)
        if du > dist[u]:
            continue
        for w, length in adj[u]:
            if du + length < dist[w]:
                dist[w] = du + length
                heapq.heappush(heap, (dist[w], w))
    return dist


def triangles_model(vertices, edges):
    nbrs = defaultdict(set)
    for s, d in edges:
        if s != d:
            nbrs[s].add(d)
            nbrs[d].add(s)
    count = {v: 0 for v in vertices}
    for u in nbrs:
        for v in nbrs[u]:
            if v > u:
                for w in nbrs[u] & nbrs[v]:
                    if w > v:
                        count[u] += 1
                        count[v] += 1
                        count[w] += 1
    return count
