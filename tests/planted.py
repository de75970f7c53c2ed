"""A seeded fixture with a planted demand signal, for the learners.

About 200 made-up cards over 15 months: type A cards take 35 kg a month, others 5 kg per household member,
with a 20% festival uplift in October and November, small noise and occasional skipped months.
"""

from __future__ import annotations

import datetime as dt
import random

from demandcast.sources.tables import struct_type

N_CARDS = 200
MONTHS = [dt.datetime(2024 + (m - 1) // 12, (m - 1) % 12 + 1, 1) for m in range(1, 16)]


def build(spark, seed: int = 7):
    rnd = random.Random(seed)
    lines, cards, members = [], [], []
    txn = 1
    for i in range(N_CARDS):
        card = f"{i:05d}"
        ctype = rnd.choice(["A", "PH", "PH", "S"])
        size = rnd.randint(1, 6)
        cards.append((card, f"Head {i}", f"shop {i % 7}", ctype, str(size)))
        for s in range(size):
            members.append((card, f"Member {i}-{s}", s + 1, str(rnd.randint(1, 85)),
                            rnd.choice(["Male", "Female"]), "Self", i * 10 + s))
        shop = str(100 + i % 7)
        for m in MONTHS:
            if rnd.random() < 0.1:
                continue
            base = 35.0 if ctype == "A" else 5.0 * size
            qty = base * (1.2 if m.month in (10, 11) else 1.0) + rnd.gauss(0, 1)
            lines.append((txn, card, 1, "Member", m + dt.timedelta(days=5), shop, ctype, m, 41, f"{qty:.2f}"))
            txn += 1
    return (
        spark.createDataFrame(lines, struct_type("ration_txn")),
        spark.createDataFrame(cards, struct_type("ration_cards")),
        spark.createDataFrame(members, struct_type("card_members")),
    )
