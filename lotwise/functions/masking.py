"""Deterministic name masking.

Party names are replaced by invented Brazilian names before they land, so
reports can be shared without exposing customers.  Each name is drawn from
fixed word lists by a SHA-256 hash of a salt, the row's key and the column
name: the same salt, key and column always give the same name, different
columns of one row are drawn separately, and the draw runs as a native Spark
expression on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common Brazilian given names used for invented person names.
FIRST_NAMES = (
    "Ana", "Antônio", "Beatriz", "Bruno", "Camila", "Carlos", "Daniela", "Diego",
    "Eduarda", "Eduardo", "Fernanda", "Felipe", "Gabriela", "Gustavo", "Helena", "Henrique",
    "Isabela", "Igor", "Juliana", "João", "Larissa", "Lucas", "Mariana", "Marcelo",
    "Natália", "Nicolas", "Olívia", "Otávio", "Patrícia", "Paulo", "Rafaela", "Rafael",
    "Sofia", "Sérgio", "Tatiane", "Thiago", "Valentina", "Vinícius", "Yasmin", "Wagner",
)

# Common Brazilian family names used for person and company names.
SURNAMES = (
    "Almeida", "Alves", "Araújo", "Barbosa", "Barros", "Cardoso", "Carvalho", "Castro",
    "Costa", "Cunha", "Dias", "Fernandes", "Ferreira", "Freitas", "Gomes", "Lima",
    "Lopes", "Martins", "Melo", "Mendes", "Monteiro", "Moreira", "Nascimento", "Nogueira",
    "Oliveira", "Pereira", "Pinto", "Ramos", "Ribeiro", "Rocha", "Rodrigues", "Santos",
    "Silva", "Souza", "Teixeira", "Vieira",
)

# Trades and legal forms used for invented company names.
COMPANY_TRADES = (
    "Comércio", "Construções", "Empreendimentos", "Engenharia", "Imóveis", "Incorporações",
    "Participações", "Serviços", "Transportes", "Agropecuária", "Consultoria", "Materiais",
)
COMPANY_FORMS = ("Ltda.", "S.A.", "ME", "EIRELI", "e Filhos", "S/A")


def _word_array(words: Sequence[str]) -> Column:
    return F.array(*[F.lit(w) for w in words])


def _pick(words: Column, size: int, digest: Column, slot: int) -> Column:
    """Choose one of ``size`` words with 8 hex digits of the digest; ``slot`` selects which 8."""
    chunk = F.substring(digest, 1 + 8 * slot, 8)
    index = F.pmod(F.conv(chunk, 16, 10).cast("bigint"), F.lit(size))
    return F.element_at(words, (index + 1).cast("int"))


def masked_name(
    key_cols: Sequence[Column], column: str, kind: Column, salt: str
) -> Column:
    """An invented name for one row and column.

    ``kind`` 'J' gives a company name, anything else (NULL included) a person's.
    The result is never NULL or empty.
    """
    seed = F.concat_ws(
        "|", F.lit(salt), F.lit(column), *[F.coalesce(c.cast("string"), F.lit("")) for c in key_cols]
    )
    digest = F.sha2(seed, 256)
    first, surnames = _word_array(FIRST_NAMES), _word_array(SURNAMES)
    trades, forms = _word_array(COMPANY_TRADES), _word_array(COMPANY_FORMS)
    person = F.concat_ws(
        " ",
        _pick(first, len(FIRST_NAMES), digest, 0),
        _pick(surnames, len(SURNAMES), digest, 1),
        _pick(surnames, len(SURNAMES), digest, 2),
    )
    company = F.concat_ws(
        " ",
        _pick(surnames, len(SURNAMES), digest, 3),
        _pick(trades, len(COMPANY_TRADES), digest, 4),
        _pick(forms, len(COMPANY_FORMS), digest, 5),
    )
    return F.when(kind == F.lit("J"), company).otherwise(person)
