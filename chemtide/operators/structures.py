"""Canonical labels of molecules, so that equal structures meet in a join however they are written.

A label is a text that two molecule graphs share exactly when their atoms can be paired one to one with
equal colours and equal bonds. Colour refinement tells atoms apart by their neighbours. Where equal atoms
remain, each is set apart in turn and the smallest resulting text wins; pairings of the graph with itself
that turn up on the way spare the search of equal branches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chemtide.operators import molecules as MOL
from chemtide.sources.tables import work_partitions


def _refined(colours: list[int], near: list[list[int]]) -> list[int]:
    """Split colours until atoms of one colour have neighbours of the same colours."""
    classes = len(set(colours))
    while True:
        keys = [(c, sorted([colours[j] for j in near[i]])) for i, c in enumerate(colours)]
        order = sorted(range(len(keys)), key=keys.__getitem__)
        colours = colours.copy()
        for at, i in enumerate(order):
            colours[i] = colours[order[at - 1]] if at and keys[i] == keys[order[at - 1]] else at
        found = len(set(colours))
        if found == classes:
            return colours
        classes = found


def canonical_label(names: list[str], bonds: Iterable[tuple[int, int]]) -> str:
    """The label of a graph of atoms, given by the ``names`` of their kinds, and ``bonds`` between them."""
    near: list[set[int]] = [set() for _ in names]
    for a, b in bonds:
        near[a].add(b)
        near[b].add(a)
    lists = [sorted(n) for n in near]
    best: list = []
    pairings: list[list[int]] = []

    def search(colours: list[int], fixed: list[int]) -> None:
        colours = _refined(colours, lists)
        members: dict[int, list[int]] = {}
        for i, c in enumerate(colours):
            members.setdefault(c, []).append(i)
        cell = min((c for c, m in members.items() if len(m) > 1), default=None)
        if cell is None:
            order = sorted(range(len(names)), key=colours.__getitem__)
            bonded = sorted((colours[a], colours[b]) for a in range(len(names)) for b in lists[a] if colours[a] < colours[b])
            if not best or bonded < best[0]:
                best[:] = [bonded, order]
            elif bonded == best[0]:
                pairing = [0] * len(names)
                for a, b in zip(best[1], order):
                    pairing[a] = b
                pairings.append(pairing)
            return
        tried: set[int] = set()
        for i in members[cell]:
            if tried and _reached(i, tried, [p for p in pairings if all(p[f] == f for f in fixed)]):
                continue
            tried.add(i)
            # The chosen atom keeps the colour, and the others of its kind come after it.
            search([c + (c == cell and j != i) for j, c in enumerate(colours)], [*fixed, i])

    kinds = {name: k for k, name in enumerate(sorted(set(names)))}
    search([kinds[n] for n in names], [])
    bonded, order = best
    return ",".join(names[i] for i in order) + "|" + ",".join(f"{a}-{b}" for a, b in bonded)


def _reached(atom: int, goals: set[int], pairings: list[list[int]]) -> bool:
    """Whether repeated use of ``pairings`` leads from ``atom`` to one of ``goals``."""
    seen, left = {atom}, [atom]
    while left:
        at = left.pop()
        if at in goals:
            return True
        for pairing in pairings:
            for other in (pairing[at], pairing.index(at)):
                if other not in seen:
                    seen.add(other)
                    left.append(other)
    return False


def _labels(batches):
    for batch in batches:
        keys = []
        for atoms, bonds in zip(batch.column("atoms").to_pylist(), batch.column("bonds").to_pylist()):
            label = canonical_label(atoms, [(b["a"], b["b"]) for b in bonds])
            keys.append(hashlib.sha256(label.encode()).hexdigest())
        yield pa.RecordBatch.from_arrays([batch.column("smiles"), pa.array(keys, pa.string())], ["smiles", "structure"])


def structure_atoms(graph: str = "graph") -> Column:
    """The heavy atoms that tell molecules apart, by element, isotope, charge and hydrogens.

    A plain hydrogen written as an atom counts as a hydrogen of the heavy atom that it is bonded to.
    """
    return F.expr(f"""transform({graph}.atoms, (x, i) -> CASE WHEN {_written_hydrogen(graph, 'i')} THEN '' ELSE
        concat_ws(' ', x.element, x.isotope, x.charge, x.h_count + size(filter({graph}.bonds, b ->
            (b.a = i AND {_written_hydrogen(graph, 'b.b')}) OR (b.b = i AND {_written_hydrogen(graph, 'b.a')})))) END)""")


def _written_hydrogen(graph: str, atom: str) -> str:
    at = f"{graph}.atoms[{atom}]"
    return f"""({at}.element = 'H' AND {at}.isotope = 0 AND {at}.charge = 0 AND {at}.degree = 1
        AND NOT exists({graph}.bonds, h -> (h.a = {atom} AND {graph}.atoms[h.b].element = 'H')
                                        OR (h.b = {atom} AND {graph}.atoms[h.a].element = 'H')))"""


def _without_gaps(atoms: str, bonds: str) -> tuple[Column, Column]:
    """Atoms without the empty ones, and the bonds between the rest by their new numbers."""
    number = f"size(filter(slice({atoms}, 1, {{0}}), x -> x != ''))"
    return F.expr(f"filter({atoms}, x -> x != '')"), F.expr(f"""transform(
        filter({bonds}, b -> {atoms}[b.a] != '' AND {atoms}[b.b] != ''),
        b -> struct({number.format('b.a')} AS a, {number.format('b.b')} AS b))""")


def labelled(df: DataFrame) -> DataFrame:
    """``smiles, structure``: a digest of the canonical label of each row of ``df (smiles, atoms, bonds)``.

    Atoms with an empty name are left out, with their bonds.
    """
    atoms, bonds = _without_gaps("atoms", "bonds")
    return df.select("smiles", atoms.alias("atoms"), bonds.alias("bonds")).mapInArrow(
        _labels, "smiles string, structure string")


def molecule_structures(texts: DataFrame) -> DataFrame:
    """``smiles, structure`` of the distinct ``texts (smiles)`` that are valid molecules.

    Two texts share a structure when their heavy atoms can be paired with equal element, isotope, charge and
    hydrogens, bonded pairs with bonded pairs. Texts that break the grammar, hold unknown elements or atoms
    beyond their highest valence are left out.
    """
    texts = texts.select("smiles").repartition(work_partitions(texts.sparkSession), "smiles").distinct()
    parsed = MOL.molecule_graph(MOL.parse_smiles(texts)).where(MOL.validity_error().isNull())
    return labelled(MOL.materialize(parsed, "atoms", structure_atoms()).select("smiles", "atoms", "graph.bonds"))


def registered_molecules(intake: DataFrame, compounds: DataFrame, structures: DataFrame) -> DataFrame:
    """How many compounds hold each submitted molecule: ``intake_id, n_compounds, zinc_id`` (the smallest).

    ``intake (intake_id, smiles)`` has one row per id; ``compounds (zinc_id, smiles)`` may repeat rows.
    ``structures`` are the ``molecule_structures`` of the texts of both. Molecules without one match nothing.
    Compounds are counted by structure before the join, so a structure under many ids is one row there.
    """
    held = compounds.select("zinc_id", "smiles").join(structures, "smiles").groupBy("structure").agg(
        F.countDistinct("zinc_id").alias("n_compounds"), F.min("zinc_id").alias("zinc_id"))
    return intake.select("intake_id", "smiles").join(structures, "smiles", "left").join(held, "structure", "left").select(
        "intake_id", F.coalesce("n_compounds", F.lit(0)).alias("n_compounds"), "zinc_id")
