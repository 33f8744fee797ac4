"""Diagnosis code sets used by the cohort jobs.

The condition dictionary below is data that must match the study protocol
exactly: condition names, their ICD-10 three-character codes (matched exactly
against the raw text) and, for the ``regex`` family, search patterns matched
anywhere in the raw text.  Each family has its own period regime (see
:mod:`gravida.operators.conditions`).

Everything else in the library derives from these tables: the 283 flag
columns of the pregnancy level, the code dimension used for joins, the
pregnancy-condition groups of the odds-ratio studies and the conflict list
of the pregnancy-level quality checks.
"""

from __future__ import annotations

from functools import cache

# Chronic conditions: condition -> exact codes (flags b_ and a_).
CHRONIC = {
    "dm": "E10 E11 E12 E13 E14 O24",
    "malnut": "E40 E41 E42 E43 E44 E45 E46",
    "nutri": "E50 E51 E52 E53 E54 E55 E56 E57 E58 E59 E60 E61 E62 E63 E64",
    "obese": "E66",
    "substance": "F10 F11 F12 F13 F14 F15 F16 F17 F18 F19",
    "schizo": "F20 F21 F22 F23 F24 F25 F28 F29",
    "neurot": "F40 F41 F42 F43 F44 F48 F45",
    "neu_deg": "G10 G11 G12 G20 G21 G22 G23 G24 G25 G26 G30 G31 G32 G35 G36 G37",
    "headache": "G43 G44",
    "neuropathy": "G50 G51 G52 G53 G54 G55 G56 G57 G58 G59 G60 G61 G62 G63 G64",
    "rhd": "I05 I06 I07 I08 I09",
    "ht": "I10 I11 I12 I13 I14 I15 O10 O13 O16",
    "isch": "I20 I21 I22 I23 I24 I25",
    "phd": "I26 I27 I28",
    "carditis": "I30 I32 I33 I38 I39 I40 I41",
    "cmp": "I42 I43",
    "arrythmia": "I44 I45 I47 I48 I49",
    "hf": "I50",
    "stroke": "I60 I61 I62 I63 I64 I69",
    "artery": "I70 I71 I72 I73 I74 I77 I78 I79",
    "vein": "I80 I81 I82 I83 I85 I86 I87 I88 I89",
    "chronic_res": "J35 J37 J40 J41 J42 J43 J44 J45",
    "pul_edema": "J81",
    "pleura": "J90 J91 J92 J93 J94",
    "oral": "K00 K01 K02 K03 K04 K05 K06 K07 K08 K09 K10 K11 K12 K13 K14",
    "gastritis": "K22 K25 K26 K27 K28 K29 K30",
    "hernia": "K40 K41 K42 K43 K44 K45 K46",
    "intestinal": "K50 K51 K52 K56 K58 K59 K60 K61 K62 K63",
    "hemorrh": "K64",
    "periton": "K65",
    "liver_fail": "K72",
    "liver": "K70 K71 K73 K74 K75 K76",
    "gallbladder": "K80 K81 K82 K83",
    "pancreas": "K85 K86",
    "bullous": "L10 L11 L12 L13 L14",
    "atopic": "L20",
    "dermatitis": "L21 L23 L25 L26 L27 L28 L30",
    "urticaria": "L50",
    "urolith": "N20 N21 N22",
    "endomet": "N80",
    "femgen": "N81 N82 N83 N84 N85 N86 N87 N88 N89 N90",
    "hypomen": "N91",
    "menorrh": "N92",
    "dysmen": "N94",
}

# Infectious conditions: condition -> exact codes (flags b_, c_ and a_).
INFECTIOUS = {
    "typhoid": "A01",
    "cholera": "A00",
    "v_age": "A08",
    "b_age": "A00 A02 A03 A04 A05",
    "p_age": "A06 A07",
    "tb": "A15 A16 A17 A18 A19",
    "myco": "A30 A31",
    "lepto": "A27",
    "std": "A51 A52 A53 A54 A55 A56 A57 A58 A59 A63 A64",
    "torch": "B58 B06 B25 B00 A60",
    "v_skin": "B01 B02 B03 B04 B05 B07 B08 B09",
    "hepatitis": "B15 B16 B17 B18 B19",
    "hiv": "B20 B21 B22 B23 B24",
    "sepsis": "A40 A41",
    "infla_cns": "G00 G01 G02 G03 G04 G08 G05 G06 G07 G09",
    "urti": "J00 J01 J02 J03 J04 J05 J06 J09 J10 J11",
    "lrti": "J12 J13 J14 J15 J16 J17 J18 J20 J21 J22",
    "uti": "N30 N34 N39",
}

# Pregnancy conditions: condition -> exact codes (flags b_, c_ and a_).
# These are also the code groups of the odds-ratio studies.
PREGNANCY = {
    "abortive": "O00 O01 O02 O03 O04 O05 O06 O07 O08",
    "preecl": "O11 O14",
    "ecl": "O15",
    "earlyhemo": "O20",
    "heg": "O21",
    "venpreg": "O22",
    "utipreg": "O23",
    "malpreg": "O25",
    "multigest": "O30",
    "malpresent": "O32",
    "disprop": "O33",
    "abnorpelv": "O34",
    "fetalprob": "O35 O36",
    "polyhydra": "O40",
    "abnamnio": "O41",
    "prom": "O42",
    "placental": "O43",
    "previa": "O44",
    "abrupt": "O45",
    "anh": "O46",
    "prolong": "O48",
    "preterm": "O60",
    "fail": "O61",
    "abnforce": "O62",
    "long": "O63",
    "obspelvic": "O65 O66",
    "malpres": "O64",
    "iph": "O67",
    "distress": "O68",
    "umbilical": "O69",
    "laceration": "O70",
    "obstrau": "O71",
    "pph": "O72",
    "retained": "O73",
    "normal": "O80",
    "instrum": "O81",
    "caesar": "O82",
    "assisted": "O83",
    "multiple": "O84",
}

# Conditions found by an unanchored regular-expression search in the raw
# code text (flags b_ and a_, chronic periods).
REGEX = {
    "arthropathy": r"M(0[0-9]|1[0-9]|2[0-5])",
    "sysconn": r"M3[0-6]",
    "dorsopathy": r"M4[0-9]|M5[0-4]",
    "muscle_dis": r"M6[0-3]",
    "synov_dis": r"M6[5-8]",
    "soft_dis": r"M8[0-9]|M9[0-4]",
    "renal_dis": r"N0[0-9]|N1[0-6]",
    "renal_fail": r"N1[7-9]",
    "breast_dis": r"N6[0-4]",
    "pid": r"N7[0-7]",
    "poison": r"T3[6-9]|T4[0-9]|T50",
    "toxic": r"T5[1-9]|T6[0-5]",
}

PERIODS = ("b", "c", "a")
# Periods each family is flagged in: b = before, c = during, a = after.
FAMILY_PERIODS = {
    "chronic": ("b", "a"),
    "infectious": ("b", "c", "a"),
    "pregnancy": ("b", "c", "a"),
    "regex": ("b", "a"),
}

# Event codes that end a pregnancy episode (exact match on the raw text).
# O08 (complications after abortion) is not an abortion event.
ABORTION_EVENT_CODES = ("O00", "O01", "O02", "O03", "O04", "O05", "O06", "O07")
DELIVERY_EVENT_CODES = ("O80", "O81", "O82", "O83", "O84")

# Abortion outcome of the odds-ratio studies, on normalised codes (O00..O08).
ABORTION_OUTCOME_PATTERN = r"^O0[0-8]$"
# A normalised code is valid when it is one letter and two digits.
VALID_CODE_PATTERN = r"^[A-Z][0-9]{2}$"

# Conflict columns of the pregnancy-level checks: labour and delivery
# conditions that contradict an abortion during the same pregnancy.  The
# list names c_prev, which no condition produces; absent columns are skipped.
CONFLICT_COLUMNS = (
    "c_preecl c_ecl c_anh c_prev c_previa c_abrupt c_polyhydra c_abnamnio "
    "c_prom c_prolong c_preterm c_fail c_abnforce c_long c_malpres "
    "c_obspelvic c_iph c_distress c_umbilical c_laceration c_obstrau c_pph "
    "c_retained c_normal c_instrum c_caesar c_assisted c_multiple c_disprop "
    "c_malpresent c_abnorpelv c_placental"
).split()

# Demographic exposures shared by all odds-ratio studies.
DEMOGRAPHIC_EXPOSURES = ("age_risk", "dom", "subsid")

# Provinces whose residents count as domiciled in the main region (dom = 0).
MAIN_REGION_PROVINCES = (31, 32, 33, 34, 35, 36, 51)
# Membership segments that are state subsidised (subsid = 1).
SUBSIDISED_SEGMENTS = (2, 3)

EXACT_FAMILIES = {"chronic": CHRONIC, "infectious": INFECTIOUS, "pregnancy": PREGNANCY}


def exact_code_rows() -> list[tuple[str, str, str]]:
    """(family, condition, code) for every exact-match code, dictionary order."""
    return [
        (family, condition, code)
        for family, table in EXACT_FAMILIES.items()
        for condition, codes in table.items()
        for code in codes.split()
    ]


# Sets of conditions are held as bits of long integers, this many in each (the sign bit stays clear).
WORD_BITS = 62


@cache
def condition_bits() -> dict[tuple[str, str], int]:
    """(family, condition) -> its bit in a set of conditions, in dictionary order."""
    families = EXACT_FAMILIES | {"regex": REGEX}
    names = [(family, condition) for family, table in families.items() for condition in table]
    return {name: bit for bit, name in enumerate(names)}


def search_letters() -> list[str]:
    """The letters in the search patterns; whatever a pattern finds holds one of them."""
    return sorted({c for pattern in REGEX.values() for c in pattern if c.isalpha()})


def flag_columns() -> list[str]:
    """All 283 flag column names in dictionary order (period_condition)."""
    return [f"{period}_{condition}" for family, condition in condition_bits() for period in FAMILY_PERIODS[family]]


def pregnancy_group_rows() -> list[tuple[str, str]]:
    """(code, group) pairs of the 39 pregnancy-condition groups."""
    return [(code, group) for group, codes in PREGNANCY.items() for code in codes.split()]


def pregnancy_groups() -> list[str]:
    """Names of the 39 pregnancy-condition groups."""
    return list(PREGNANCY)


def pregnancy_exposures() -> list[str]:
    """The up-to-119 pregnancy-level exposures, in study order.

    b_/c_/a_ of each pregnancy condition except abortive, then the
    demographics, then abortive before and after the pregnancy.
    """
    groups = [g for g in PREGNANCY if g != "abortive"]
    return (
        [f"{p}_{g}" for g in groups for p in ("b", "c", "a")]
        + list(DEMOGRAPHIC_EXPOSURES)
        + ["b_abortive", "a_abortive"]
    )
