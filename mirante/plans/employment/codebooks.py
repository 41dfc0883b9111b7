"""Codes and labels for the public employment records, spelled as displayed on the dashboard."""

# File-name tokens of the three feeds.
ON_TIME, LATE, CANCELLED = FEEDS = ("MOV", "FOR", "EXC")

# Movement types.
HIRING_TYPES = (10, 20, 25, 35, 70, 97)
SEPARATION_TYPES = (31, 32, 33, 40, 43, 45, 50, 60, 80, 90, 98, 99)
RESIGNATION = 40
MOVEMENT_CLASSES = {"Admissões": HIRING_TYPES, "Desligamentos": SEPARATION_TYPES}

MALE, FEMALE = 1, 3
HOME_STATE = 52

# Source file headers that differ from their column names.
ACCENTED_HEADINGS = {
    "competenciamov": "competênciamov",
    "municipio": "município",
    "saldomovimentacao": "saldomovimentação",
    "cbo2002ocupacao": "cbo2002ocupação",
    "graudeinstrucao": "graudeinstrução",
    "racacor": "raçacor",
    "tipomovimentacao": "tipomovimentação",
    "tipodedeficiencia": "tipodedeficiência",
    "salario": "salário",
    "origemdainformacao": "origemdainformação",
}

# Official two-digit state codes.
STATES = {
    11: "RO",
    12: "AC",
    13: "AM",
    14: "RR",
    15: "PA",
    16: "AP",
    17: "TO",
    21: "MA",
    22: "PI",
    23: "CE",
    24: "RN",
    25: "PB",
    26: "PE",
    27: "AL",
    28: "SE",
    29: "BA",
    31: "MG",
    32: "ES",
    33: "RJ",
    35: "SP",
    41: "PR",
    42: "SC",
    43: "RS",
    50: "MS",
    51: "MT",
    52: "GO",
    53: "DF",
}

_FLAG_LABELS = {0: "Não", 1: "Sim", 9: "Não Identificado"}

# Code-to-label mappings by source column. The numeric prefixes set the sort order of the dashboard's legends.
CODEBOOKS = {
    "sexo": {1: "Masculino", 3: "Feminino", 9: "Não Identificado"},
    "racacor": {
        1: "1-Branca",
        2: "2-Preta",
        3: "3-Parda",
        4: "4-Amarela",
        5: "5-Indígena",
        6: "6-Não informada",
        9: "7-Não Identificado",
    },
    "graudeinstrucao": {
        1: "1-Analfabeto",
        2: "2-Até 5ª Incompleto",
        3: "3-5ª Completo Fundamental",
        4: "4-6ª a 9ª Fundamental",
        5: "5-Fundamental Completo",
        6: "6-Médio Incompleto",
        7: "7-Médio Completo",
        8: "8-Superior Incompleto",
        9: "10-Superior Completo",
        10: "11-Mestrado",
        11: "12-Doutorado",
        80: "13-Pós-Graduação completa",
        99: "14-Não Identificado",
    },
    "categoria": {
        101: "1-Empregado - Geral, inclusive o empregado público da administração direta ou indireta contratado pela CLT",
        102: "2-Empregado - Trabalhador rural por pequeno prazo da Lei 11.718/2008",
        103: "3-Empregado - Aprendiz",
        104: "4-Empregado - Doméstico",
        105: "5-Empregado - Contrato a termo firmado nos termos da Lei 9.601/1998",
        106: "6-Trabalhador temporário - Contrato nos termos da Lei 6.019/1974",
        107: "7-Empregado - Contrato de trabalho Verde e Amarelo - sem acordo para antecipação mensal da multa rescisória do FGTS",
        108: "8-Empregado - Contrato de trabalho Verde e Amarelo - com acordo para antecipação mensal da multa rescisória do FGTS",
        111: "9-Empregado - Contrato de trabalho intermitente",
        999: "10-Não Identificado",
    },
    "tipoestabelecimento": {
        1: "1-CNPJ",
        3: "2-CAEPF(Cadastro de Atividade Econômica de Pessoa Física)",
        4: "3-CNO(Cadastro Nacional de Obra)",
        5: "4-CEI(CAGED)",
        9: "5-Não Identificado",
    },
    "tipodedeficiencia": {
        0: "1-Não Deficiente",
        1: "2-Física",
        2: "3-Auditiva",
        3: "4-Visual",
        4: "5-Intelectual (Mental)",
        5: "6-Múltipla",
        6: "7-Reabilitado",
        9: "8-Não Identificado",
    },
    "tamestabjan": {
        1: "1-Zero",
        2: "2-De 1 a 4",
        3: "3-De 5 a 9",
        4: "4-De 10 a 19",
        5: "5-De 20 a 49",
        6: "6-De 50 a 99",
        7: "7-De 100 a 249",
        8: "8-De 250 a 499",
        9: "9-De 500 a 999",
        10: "10-1000 ou Mais",
        99: "11-Ignorado",
        98: "12-Inválido",
        97: "13-Não se Aplica",
        90: "14-Não Identificado",
    },
    "indtrabintermitente": _FLAG_LABELS,
    "indtrabparcial": _FLAG_LABELS,
    "indicadoraprendiz": _FLAG_LABELS,
    "origemdainformacao": {1: "1-eSocial", 2: "2-CAGED", 3: "3-EmpregadoWEB"},
    "indicadordeforadoprazo": {0: "Não", 1: "Sim"},
}

# Right-closed bins for age and weekly hours.
AGE_EDGES = (0, 17, 24, 29, 39, 49, 64, 1000)
AGE_BAND_NUMBERS = range(1, len(AGE_EDGES))
AGE_BANDS = (
    "1-Até 17 anos",
    "2-De 18 a 24 anos",
    "3-De 25 a 29 anos",
    "4-De 30 a 39 anos",
    "5-De 40 a 49 anos",
    "6-De 50 a 64 anos",
    "7-De 65 anos ou mais",
)
HOURS_EDGES = (-1, 14, 39, 44, 48, 1000)
HOURS_BANDS = (
    "1-Até 14 horas",
    "2-De 15 a 39 horas",
    "3-De 40 a 44 horas",
    "4-De 45 a 48 horas",
    "5-De 49 ou mais horas",
)
