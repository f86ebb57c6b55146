"""Code domains of the company registry, declared once.

The decoders in ``functions.codes`` and the accepted-values checks in
``operators.quality`` both read these tables, so a label and the check
that guards its code cannot drift apart.
"""

from __future__ import annotations

# Label used for any code that is NULL or outside its domain.
NOT_INFORMED = "NAO INFORMADO"

# Company size class (porte), by two-digit code.
SIZE_LABELS = {
    "00": "NAO INFORMADO",
    "01": "MICRO EMPRESA",
    "03": "EMPRESA DE PEQUENO PORTE",
    "05": "DEMAIS",
}

# Head office (1) or branch (2) flag of an establishment.
HEAD_OFFICE_LABELS = {
    "1": "MATRIZ",
    "2": "FILIAL",
}

# Registration status of an establishment; 02 is the active status.
STATUS_LABELS = {
    "01": "NULA",
    "02": "ATIVA",
    "03": "SUSPENSA",
    "04": "INAPTA",
    "08": "BAIXADA",
}
ACTIVE_STATUS = "02"
CLOSED_STATUS = "08"

# Partner type: company, person or foreigner.
PARTNER_TYPE_LABELS = {
    "1": "PESSOA JURIDICA",
    "2": "PESSOA FISICA",
    "3": "ESTRANGEIRO",
}
CORPORATE_PARTNER = "1"
INDIVIDUAL_PARTNER = "2"

# Legal-form category, by the first digit of the legal-form code.
LEGAL_CATEGORY_LABELS = {
    "0": "NAO INFORMADA",
    "1": "ADMINISTRACAO PUBLICA",
    "2": "ENTIDADES EMPRESARIAIS",
    "3": "ENTIDADES SEM FINS LUCRATIVOS",
    "4": "PESSOAS FISICAS",
    "5": "ORGANIZACOES INTERNACIONAIS",
}

# Business legal forms (category 2) that do not require partners.
PARTNERS_REQUIRED_CATEGORY = "2"
PARTNERS_NOT_REQUIRED = ("2135", "2305", "2313")

# Economic-activity sections: inclusive ranges of the two-digit division.
CNAE_SECTION_RANGES = [
    (1, 3, "A"), (5, 9, "B"), (10, 33, "C"), (35, 35, "D"), (36, 39, "E"),
    (41, 43, "F"), (45, 47, "G"), (49, 53, "H"), (55, 56, "I"), (58, 63, "J"),
    (64, 66, "K"), (68, 68, "L"), (69, 75, "M"), (77, 82, "N"), (84, 84, "O"),
    (85, 85, "P"), (86, 88, "Q"), (90, 93, "R"), (94, 96, "S"), (97, 97, "T"),
    (99, 99, "U"),
]

# Upper-case, unaccented names of the activity sections.
CNAE_SECTION_LABELS = {
    "A": "AGRICULTURA, PECUARIA, PRODUCAO FLORESTAL, PESCA E AQUICULTURA",
    "B": "INDUSTRIAS EXTRATIVAS",
    "C": "INDUSTRIAS DE TRANSFORMACAO",
    "D": "ELETRICIDADE E GAS",
    "E": "AGUA, ESGOTO, GESTAO DE RESIDUOS E DESCONTAMINACAO",
    "F": "CONSTRUCAO",
    "G": "COMERCIO E REPARACAO DE VEICULOS AUTOMOTORES E MOTOCICLETAS",
    "H": "TRANSPORTE, ARMAZENAGEM E CORREIO",
    "I": "ALOJAMENTO E ALIMENTACAO",
    "J": "INFORMACAO E COMUNICACAO",
    "K": "ATIVIDADES FINANCEIRAS, DE SEGUROS E SERVICOS RELACIONADOS",
    "L": "ATIVIDADES IMOBILIARIAS",
    "M": "ATIVIDADES PROFISSIONAIS, CIENTIFICAS E TECNICAS",
    "N": "ATIVIDADES ADMINISTRATIVAS E SERVICOS COMPLEMENTARES",
    "O": "ADMINISTRACAO PUBLICA, DEFESA E SEGURIDADE SOCIAL",
    "P": "EDUCACAO",
    "Q": "SAUDE HUMANA E SERVICOS SOCIAIS",
    "R": "ARTES, CULTURA, ESPORTE E RECREACAO",
    "S": "OUTRAS ATIVIDADES DE SERVICOS",
    "T": "SERVICOS DOMESTICOS",
    "U": "ORGANISMOS INTERNACIONAIS E OUTRAS INSTITUICOES EXTRATERRITORIAIS",
}

# The 26 states, the Federal District and EX for establishments abroad.
STATES = (
    "AC", "AL", "AM", "AP", "BA", "CE", "DF", "ES", "GO", "MA", "MG", "MS", "MT",
    "PA", "PB", "PE", "PI", "PR", "RJ", "RN", "RO", "RR", "RS", "SC", "SE", "SP",
    "TO", "EX",
)
