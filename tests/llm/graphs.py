"""Reference implementation of connected components using minimum-label propagation."""


def min_reachable_nodes(n_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    component_ids = list(range(n_nodes))
    while any(component_ids[src] != component_ids[dst] for src, dst in edges):
        for src, dst in edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids
