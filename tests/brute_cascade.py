"""A row-at-a-time simulation of the dimension triggers, used only as a test oracle.

Changes are applied one by one in seq order; an UPDATE that switches a group or
class off updates its current children, whose own triggers run in turn, down to
the items of switched-off families.
"""

from __future__ import annotations

import pyarrow.parquet as pq

KEYS = {"item_grupo": "id_grupo", "item_clase": "id_clase", "item_familia": "id_familia"}
CHILD = {"item_grupo": ("item_clase", "id_grupo"), "item_clase": ("item_familia", "id_clase")}
REASON = "ANULACION MASIVA POR ANULACION DE FAMILIA"


def _actor_int(actor):
    try:
        return int(str(actor).strip()) if actor is not None else None
    except ValueError:
        return None


def simulate(base_dir: str):
    """Final activity of every row, and the annulled items."""
    state, annulled = simulate_rows(base_dir)
    return {(t, i): r.get("activo") for t, rs in state.items() for i, r in rs.items()}, annulled


def simulate_rows(base_dir: str):
    """Final rows of every table by key, and the annulled items."""
    def rows(name):
        return pq.read_table(f"{base_dir}/{name}.parquet").to_pylist()
    state = {t: {r[k]: dict(r) for r in rows(t)} for t, k in KEYS.items()}
    items = {r["id_item"]: dict(r) for r in rows("item_master")}
    seen, changes = set(), []
    for c in sorted(rows("catalog_changes"), key=lambda r: r["seq"]):
        if c["seq"] not in seen:
            seen.add(c["seq"])
            changes.append(c)
    annulled = {}

    def on_update(table, row_id, old_activo, new_activo, cause):
        if not (new_activo is False and old_activo is not False):
            return
        if table in CHILD:
            child, ref = CHILD[table]
            for cid, crow in list(state[child].items()):
                if crow.get(ref) == row_id:
                    old = crow.get("activo")
                    crow["activo"] = False
                    on_update(child, cid, old, False, cause)
        else:
            for iid, item in items.items():
                if item["id_familia"] == row_id and item["activo_item"] == 1:
                    item["activo_item"] = 0
                    annulled[iid] = (row_id, cause["changed_at"], _actor_int(cause["actor"]), cause["seq"])

    for c in changes:
        t, key = c["table_name"], KEYS[c["table_name"]]
        if c["op"] == "DELETE":
            if c["before"] is not None:
                state[t].pop(c["before"][key], None)
            continue
        if c["after"] is None or c["after"][key] is None:
            continue
        image = {k: v for k, v in c["after"].items()}
        row_id = image[key]
        state[t][row_id] = {**state[t].get(row_id, {}), **image}
        if c["op"] == "UPDATE":
            before = c["before"] or {}
            on_update(t, row_id, before.get("activo"), image.get("activo"), c)
    return state, annulled
