"""Edge-case rows for the input tables. All data is synthetic, including contact details and corrupted text."""

import json
import math
from datetime import date

from tests.support import TABLES, load

FIRST_LOAD = date(2023, 11, 15)
LAST_LOAD = date(2024, 2, 15)

SAMPLE = {
    "departamento": "Maruñal",
    "municipio": "Peña Rara",
    "fecha": "2020-02-29",
    "propiedad_observada": "pH",
    "resultado": "7.0",
    "unidad_del_resultado": "u",
    "latitud": "4.5",
    "longitud": "-74.0",
}
SAMPLES = [
    {},
    SAMPLE | {"resultado": None},
    *[SAMPLE] * 3,
    SAMPLE | {"nombre_del_punto_de_monitoreo": "  ", "resultado": "8"},
    SAMPLE
    | {
        "nombre_del_punto_de_monitoreo": "💧\n",
        "resultado": "14.01",
        "latitud": "15",
        "longitud": "-66",
    },
    SAMPLE
    | {
        "fecha": "2000 JAN  01 12:00:00 AM",
        "resultado": "-0",
        "latitud": "4.5e0",
        "longitud": None,
    },
    SAMPLE
    | {
        "fecha": "2/15/2024T",
        "resultado": "9" * 400,
        "latitud": "NaN",
        "longitud": "Infinity",
    },
    SAMPLE | {"fecha": "2020-02-29\n", "tipo_fuente": "NULO", "elevacion": "+7"},
    SAMPLE | {"fecha": "2021-02-29", "tipo_fuente": "OTROS"},
    SAMPLE | {"departamento": "Maruñal\t"},
    SAMPLE | {"departamento": "M"},
    SAMPLE | {"departamento": "DOR"},
    SAMPLE | {"municipio": " "},
    SAMPLE | {"municipio": "desconocido"},
    SAMPLE
    | {
        "propiedad_observada": "Never measured",
        "resultado": "ND",
        "unidad_del_resultado": "",
    },
    SAMPLE | {"propiedad_observada": "Hexaclorobenceno", "resultado": "6"},
]

PROVIDER = {
    "nombre": "Aguas Raras",
    "departamento_prestacion": "Maruñal",
    "municipio_prestacion": "Peña Rara",
    "servicio": "Acueducto y Aseo",
}
API_ROWS = [
    {},
    *[PROVIDER | {"estado": "No operativa", "clasificacion": "Grande"}] * 2,
    PROVIDER | {"nombre": " ", "servicio": "Gas", "clasificacion": "Única"},
    PROVIDER | {"nombre": "Aguas Rara💧", "servicio": "Gas"},
    PROVIDER | {"servicio": "Acüeducto", "zona": "NULO"},
]
REGISTRY_ROWS = [
    {},
    PROVIDER,
    PROVIDER | {"nit": "  ", "email": "a@b.example\n", "telefono": "+(555) 010-0000"},
    PROVIDER
    | {
        "nit": "",
        "estado": " suspendida",
        "email": " A@B.example ",
        "suscriptores": "3 - 4",
    },
    PROVIDER
    | {
        "nit": " 1",
        "departamento_prestacion": "MARUNAL",
        "cobertura": "12,5% ",
        "tarifa": ".5",
    },
    PROVIDER
    | {
        "nit": " 1",
        "municipio_prestacion": "",
        "municipio_domicilio": "Sede",
        "direccion": 'a\r\n"b"',
    },
]

REPORT = {
    "provider_id": "odd",
    "servicio": "ACUEDUCTO",
    "fecha": date(2023, 1, 2),
    "load_date": FIRST_LOAD,
}
LOCATION = {"departamento": "MARUNAL", "municipio": "PENA RARA"}
READING = LOCATION | {
    "parametro": "PH",
    "fecha": date(2023, 1, 2),
    "load_date": FIRST_LOAD,
}

CSV_FILES = [
    b"",
    b"\n\r\n",
    b"\xef\xbb\xbf",
    b"Nombre,Municipio",
    b"\xef\xbb\xbf\r\n\nNOMBRE,Municipio,municipio\r\n a ,NA,x\r\nb\r\nc,d,e,\r\n\r\n \r\n,,\r\n",
    'Año (m³),"Nom\nbre",ﬁn,Teléfono ,Fecha\n1,2.5,9223372036854775808, -3 ,"null"'.encode(),
    "nombre,municipio\nPeña,Güira\n".encode() + "Peña,Güira\n".encode("latin-1"),
    b"\xef\xbb\xbfnombre,municipio,servicio\n\xf1,b,c\n",
    b'nombre,municipio\n"a,\n\n""b""\r\n",""\n5" pipe,"x"y\n"""",",\n"\n""\n"\n","\n"\nback\\,"slash\\"\n',
]


def make_response(pull_id, page_offset, body, page_limit=2, attempt=1, http_status=200):
    """Build an API response row. An integer ``body`` generates a JSON page with that many records."""
    if isinstance(body, int):
        body = json.dumps(
            [
                {"Nombre": f"{pull_id}/{page_offset}/{attempt}/{index}"}
                for index in range(body)
            ]
        )
    return {
        "pull_id": pull_id,
        "page_offset": page_offset,
        "attempt": attempt,
        "page_limit": page_limit,
        "http_status": http_status,
        "body": body,
    }


INVALID_BODIES = [
    *[
        None,
        "",
        "null",
        "7",
        "{}",
        "<html>",
        "[1]",
        "[null]",
        '[""]',
        "[[]]",
        '[{"a": "b"}, 1]',
        "[{'a': 'b'}]",
    ],
    *[
        '[{"a": "b"}',
        '[{"a": "b"}] x',
        '[{"a": "b"}]}',
        '{"data": [], "x',
        '{"data": {"a": "b"}}',
        '{"data": "[]"}',
    ],
]
RESPONSES = [
    *[
        make_response(1000 + index, 0, body)
        for index, body in enumerate(INVALID_BODIES)
    ],
    make_response(
        -1,
        0,
        ' {"x": [1], "data": [{" NOMBRE ": " a ", "Clasificación": null}, {"nombre": ""}, {}]}',
        5,
    ),
    *[make_response(2001, 2, 1)],
    *[
        make_response(2002, 0, 0, attempt=5),
        make_response(2002, 0, 0, http_status=None),
        make_response(2002, 0, 0, 0, attempt=2),
    ],
    *[
        make_response(2003, 0, 3),
        make_response(2003, 0, 1, attempt=2),
        make_response(2003, 2, 4, 4),
        make_response(2003, 6, 0),
    ],
    # Pages outside the pagination sequence: before its start, at misaligned offsets, rejoining it, and past its end.
    *[make_response(2004, offset, 2) for offset in (-2, 0, 1, 2, 3, 4, 6, 10)],
    *[
        make_response(2004, 5, 1, 1),
        make_response(2004, 7, 0),
        make_response(2004, 8, 1, attempt=4),
    ],
    *[make_response(2005, 0, 2), make_response(2005, 1, 0)],
]

EDGE_CASE_ROWS = {
    "stg_new": [row | {"seq": 10**12 + index} for index, row in enumerate(SAMPLES)],
    "stg_old": [
        row | {"seq": 10**12 + index} for index, row in enumerate(REGISTRY_ROWS)
    ],
    "stg_api": [row | {"seq": -1 - index} for index, row in enumerate(API_ROWS)],
    "api_responses": RESPONSES,
    "stored_prestadores": [
        {
            "provider_id": "  ",
            "departamento": "MARUÑAL",
            "municipio": "PEÑA RARA",
            "es_publica": True,
        },
    ],
    "dim_prestador_stage": [
        {"provider_id": "odd", "nombre": "Gone later", "load_date": FIRST_LOAD},
        {"provider_id": "odd", "load_date": LAST_LOAD} | LOCATION,
        {"provider_id": " ", "load_date": date(2024, 2, 1)},
    ],
    "fact_servicio_stage": [
        {"load_date": FIRST_LOAD},
        *[
            REPORT | {"estado": status}
            for status in (None, "SUSPENDIDA", "OPERATIVA", "OPERATIVA")
        ],
        REPORT | {"estado": "", "load_date": LAST_LOAD},
        REPORT | {"estado": "", "servicio": None, "fecha": None},
    ],
    "fact_calidad_stage": [
        {"load_date": date(2024, 1, 1)},
        *[
            READING | {"valor": value}
            for value in (None, math.nan, math.inf, -math.inf, 0.0, -0.0)
        ],
        *[
            READING | {"parametro": "constant", "valor": 0.1, "unidad": unit}
            for unit in ("", "", "b", "B")
        ],
        READING | {"parametro": "", "municipio": "", "fecha": None, "valor": 1.0},
    ],
    **{
        name: [
            {"file_id": 2**40 + index, "file_name": "odd.csv", "content": content}
            for index, content in enumerate([*CSV_FILES, CSV_FILES[-1], b""])
        ]
        for name in ("sample_files", "registry_files")
    },
}


def load_with_edge_cases(data_dir: str) -> dict[str, list[dict]]:
    return {
        name: load(data_dir, name).to_pylist() + EDGE_CASE_ROWS.get(name, [])
        for name in TABLES
    }
