"""The property-insurance source model as data: declared columns, types and integrity rules.

Table and column names are Portuguese because they are the source's data contract:
pessoa (person), seguradora (insurer), cliente (customer), corretor (broker), imovel (insured
property), mobilia (furnishing), apolice (policy), sinistro (claim), vistoria (inspection) and
historico (property history).

Raw snapshots arrive with integer columns as bigint, amounts as decimal(38,18) and dates as date;
the declared limits below are the source's rules, which raw data may break.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

ADDRESS_COLUMNS = ("rua", "numero", "bairro", "cidade", "estado", "cep")

# The five property-type labels the source declares, exactly as spelled there.
PROPERTY_TYPES = ("Casa", "Apartamento", "Terreno", "Sala Comercial", "Depósito")

_RAW_TYPES = {
    "bigint": T.LongType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "decimal": T.DecimalType(38, 18),
}


@dataclass(frozen=True)
class Table:
    """One source table: raw column types in declared order plus its declared rules."""

    name: str
    columns: tuple[tuple[str, str], ...]
    required: tuple[str, ...] = ()
    lengths: tuple[tuple[str, int], ...] = ()
    decimals: tuple[tuple[str, int, int], ...] = ()
    ints: tuple[str, ...] = ()
    keys: tuple[tuple[str, ...], ...] = ()
    domains: tuple[tuple[str, tuple[str, ...]], ...] = field(default=())

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, _RAW_TYPES[t], True) for c, t in self.columns])


@dataclass(frozen=True)
class Reference:
    """A declared foreign key: child columns referencing parent columns, in matching order."""

    child: str
    child_columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]


_ADDRESS = (("rua", "string"), ("numero", "bigint"), ("bairro", "string"), ("cidade", "string"),
            ("estado", "string"), ("cep", "string"))


_ADDRESS_LENGTHS = (("rua", 100), ("bairro", 50), ("cidade", 50), ("estado", 50), ("cep", 10))

TABLES: dict[str, Table] = {
    t.name: t for t in (
        Table("pessoa",
              (("id_pessoa", "bigint"), ("nome", "string"), ("cpf", "string"), ("telefone", "string"),
               ("email", "string"), ("data_nasc", "date")) + _ADDRESS,
              required=("id_pessoa", "nome", "cpf"),
              lengths=_ADDRESS_LENGTHS + (("nome", 255), ("cpf", 14), ("telefone", 20), ("email", 255)),
              ints=("numero",),
              keys=(("id_pessoa",),)),
        Table("seguradora",
              (("id_seguradora", "bigint"), ("nome", "string"), ("cnpj", "string"),
               ("razao_social", "string"), ("telefone", "string"), ("email", "string")) + _ADDRESS,
              required=("id_seguradora", "nome", "cnpj", "razao_social"),
              lengths=_ADDRESS_LENGTHS + (("nome", 255), ("cnpj", 18), ("razao_social", 100),
                                          ("telefone", 20), ("email", 255)),
              ints=("numero",),
              keys=(("id_seguradora",), ("cnpj",))),
        Table("cliente", (("id_cliente", "bigint"), ("id_pessoa", "bigint")),
              required=("id_cliente", "id_pessoa"),
              keys=(("id_cliente",),)),
        Table("corretor", (("id_seguradora", "bigint"), ("id_pessoa", "bigint")),
              required=("id_seguradora", "id_pessoa"),
              keys=(("id_seguradora", "id_pessoa"),)),
        Table("imovel",
              (("id_imovel", "bigint"), ("tipo", "string"), ("area", "decimal"), ("valor", "decimal"),
               ("descricao", "string"), ("id_seguradora", "bigint"), ("id_cliente", "bigint")) + _ADDRESS,
              required=("id_imovel", "tipo", "area", "valor", "id_seguradora", "id_cliente"),
              lengths=_ADDRESS_LENGTHS + (("descricao", 255),),
              decimals=(("area", 10, 2), ("valor", 15, 2)),
              ints=("numero",),
              keys=(("id_imovel",),),
              domains=(("tipo", PROPERTY_TYPES),)),
        Table("mobilia",
              (("id_mobilia", "bigint"), ("id_imovel", "bigint"), ("nome", "string"), ("valor", "decimal")),
              required=("id_mobilia", "id_imovel", "nome", "valor"),
              lengths=(("nome", 255),),
              decimals=(("valor", 10, 2),),
              keys=(("id_mobilia",),)),
        Table("apolice",
              (("id_apolice", "bigint"), ("id_imovel", "bigint"), ("id_corretor_pessoa", "bigint"),
               ("id_corretor_seguradora", "bigint"), ("data_inicio", "date"), ("data_fim", "date"),
               ("valor_cobertura", "decimal")),
              required=("id_apolice", "id_imovel", "id_corretor_pessoa", "id_corretor_seguradora",
                        "data_inicio", "data_fim", "valor_cobertura"),
              decimals=(("valor_cobertura", 10, 2),),
              keys=(("id_apolice",),)),
        Table("sinistro",
              (("id_sinistro", "bigint"), ("id_imovel", "bigint"), ("data_ocorrencia", "date"),
               ("descricao", "string"), ("valor_prejuizo", "decimal")),
              required=("id_sinistro", "id_imovel", "data_ocorrencia", "descricao", "valor_prejuizo"),
              decimals=(("valor_prejuizo", 15, 2),),
              keys=(("id_sinistro",),)),
        Table("vistoria",
              (("id_vistoria", "bigint"), ("id_imovel", "bigint"), ("data_vistoria", "date"),
               ("descricao", "string")),
              required=("id_vistoria", "id_imovel", "data_vistoria", "descricao"),
              keys=(("id_vistoria",),)),
        Table("historico",
              (("id_historico", "bigint"), ("id_imovel", "bigint"), ("data_atualizacao", "date"),
               ("descricao", "string")),
              required=("id_historico", "id_imovel", "data_atualizacao", "descricao"),
              lengths=(("descricao", 500),),
              keys=(("id_historico",),)),
    )
}

# Inputs that are no tables of the source: the persons' snapshot before the current one, and claim closings.
SUPPLEMENTS: dict[str, Table] = {
    "pessoa_anterior": Table("pessoa_anterior", TABLES["pessoa"].columns, keys=(("id_pessoa",),)),
    "encerramento": Table("encerramento", (("id_sinistro", "bigint"), ("data_encerramento", "date")), keys=(("id_sinistro",),)),
}

# Declared references, in the order the source declares them.
REFERENCES: tuple[Reference, ...] = (
    Reference("cliente", ("id_pessoa",), "pessoa", ("id_pessoa",)),
    Reference("corretor", ("id_pessoa",), "pessoa", ("id_pessoa",)),
    Reference("corretor", ("id_seguradora",), "seguradora", ("id_seguradora",)),
    Reference("imovel", ("id_seguradora",), "seguradora", ("id_seguradora",)),
    Reference("imovel", ("id_cliente",), "cliente", ("id_cliente",)),
    Reference("mobilia", ("id_imovel",), "imovel", ("id_imovel",)),
    Reference("apolice", ("id_imovel",), "imovel", ("id_imovel",)),
    Reference("apolice", ("id_corretor_seguradora", "id_corretor_pessoa"), "corretor",
              ("id_seguradora", "id_pessoa")),
    Reference("sinistro", ("id_imovel",), "imovel", ("id_imovel",)),
    Reference("vistoria", ("id_imovel",), "imovel", ("id_imovel",)),
)

TABLE_ORDER = tuple(TABLES)

# Curated tables: silver table name -> the raw table it is built from, in build order.
CURATED_ORDER = ("apolice", "sinistro", "mobilia", "vistoria", "seguradora", "cliente", "corretor", "imovel")

# Spark type of the columns the source declares INT (raw snapshots hold them as bigint).
INT_COLUMNS_TYPE = "int"
