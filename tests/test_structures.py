import itertools
import random

import pytest

from chemtide.operators import structures as ST

# Atoms and bonds; lower-case atoms are aromatic.
MOLECULES = {
    "toluene": ("C c c c c c c", "01 12 23 34 45 56 61"),
    "tert-butyl ether": ("C C C C O C C C C", "01 02 03 04 45 56 57 58"),
    "decalin": ("C C C C C C C C C C", "01 12 23 34 45 50 06 67 78 89 91"),
    "bicyclopentyl": ("C C C C C C C C C C", "01 12 23 34 40 05 56 67 78 89 95"),
    "cubane": ("C C C C C C C C", "01 12 23 30 45 56 67 74 04 15 26 37"),
    "imidazole": ("c n c c n C", "01 12 23 34 40 45"),
    "two waters and ethanol": ("O O C C O", "23 34"),
}


def respelled(atoms, bonds, rng):
    """A SMILES text of the molecule from a random atom on, with random branches and ring digits."""
    near = {i: [] for i in range(len(atoms))}
    for a, b in bonds:
        near[a].append(b)
        near[b].append(a)
    label, order, parent, children, closures = {}, [], {}, {}, {i: [] for i in near}

    def visit(i, up):
        order.append(i)
        parent[i], children[i] = up, []
        for j in rng.sample(near[i], len(near[i])):
            if j == up or frozenset((i, j)) in label:
                continue
            if j in parent:
                label[frozenset((i, j))] = text = f"%{len(label) + 1 + shift:02d}"
                closures[i].append(text)
                closures[j].append(text)
            else:
                children[i].append(j)
                visit(j, i)

    def write(i):
        tails = [write(j) for j in children[i]]
        return atoms[i] + "".join(closures[i]) + "".join(f"({t})" for t in tails[:-1]) + "".join(tails[-1:])

    shift, parts = rng.randint(0, 40), []
    for i in rng.sample(range(len(atoms)), len(atoms)):
        if i not in parent:
            visit(i, None)
            parts.append(write(i))
    return ".".join(parts)


def structures(spark, texts):
    rows = ST.molecule_structures(spark.createDataFrame([(t,) for t in texts], "smiles string")).collect()
    return {r["smiles"]: r["structure"] for r in rows}


def test_respellings_share_a_structure_and_other_molecules_do_not(spark):
    rng, texts = random.Random(6), {}
    for name, (atoms, bonds) in MOLECULES.items():
        pairs = [(int(b[0]), int(b[1])) for b in bonds.split()]
        for _ in range(12):
            texts[respelled(atoms.split(), pairs, rng)] = name
    found = structures(spark, texts)
    assert set(found) == set(texts)
    by_name = {name: {found[t] for t, n in texts.items() if n == name} for name in MOLECULES}
    assert all(len(keys) == 1 for keys in by_name.values())
    assert len(set.union(*by_name.values())) == len(MOLECULES)


@pytest.mark.parametrize("equal", [
    ["Oc1ccccc1", "c1ccc(O)cc1", "C1=CC=CC=C1O"], ["O", "[H]O[H]", "[OH2]"], ["C[C@H](N)O", "C[C@@H](O)N"],
    ["[NH4+].[Cl-]", "[Cl-].[NH4+]"], ["F/C=C/F", "FC=CF"]])
def test_spellings_of_one_molecule(spark, equal):
    assert len(set(structures(spark, equal).values())) == 1 and len(structures(spark, equal)) == len(equal)


def test_isotopes_charges_and_hydrogens_differ_and_invalid_texts_have_no_structure(spark):
    texts = ["C", "[13C]", "[13CH4]", "[CH3+]", "[CH3-]", "C=C", "CC", "[2H]O[2H]", "O"]
    assert len(set(structures(spark, texts).values())) == len(texts)
    assert structures(spark, ["C1CC", "", None, "CC.", "C(C)(C)(C)(C)C", "[Se]", "x y"]) == {}


def test_labels_match_trying_all_orders():
    rng, labels = random.Random(2), {}
    for _ in range(300):
        names = [rng.choice("ab") for _ in range(5)]
        bonds = [p for p in itertools.combinations(range(5), 2) if rng.random() < 0.5]
        smallest = min(
            ("".join(names[i] for i in order), sorted(tuple(sorted((order.index(a), order.index(b)))) for a, b in bonds))
            for order in itertools.permutations(range(5)))
        labels.setdefault(str(smallest), set()).add(ST.canonical_label(names, bonds))
    assert all(len(found) == 1 for found in labels.values())
    assert len(set.union(*labels.values())) == len(labels)


def test_compounds_are_counted_by_structure(spark):
    intake = spark.createDataFrame([(1, "OCC"), (2, "CCN"), (3, None), (4, "C("), (5, "C(O)C")], "intake_id long, smiles string")
    compounds = spark.createDataFrame([("Z3", "CCO"), ("Z3", "CCO"), ("Z2", "OCC"), ("Z1", "C("), ("Z4", "CC")],
                                      "zinc_id string, smiles string")
    known = ST.molecule_structures(intake.select("smiles").union(compounds.select("smiles")))
    rows = ST.registered_molecules(intake, compounds, known).orderBy("intake_id").collect()
    assert [tuple(r) for r in rows] == [(1, 2, "Z2"), (2, 0, None), (3, 0, None), (4, 0, None), (5, 2, "Z2")]
