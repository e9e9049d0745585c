"""A sample delivery small enough to verify by hand. All records and errors are synthetic."""

from pathlib import Path

SALES_HEADER = "Data Venda,Id Cliente,Id Produto,Id Loja,Qtd. Vendida,Qtd. Devolvida,Preco Unitario"

EXPORTS = {
    "clientes.csv": """\
Id Cliente,Nome Completo,Genero,Data de Nacimento
1,Ana,F,1990-01-01
1,Ana Segunda,M,1991-01-01
,Carlos,M,1985-05-05
7,Bia," feminino ",invalida
3,Davi,X,1985-05-05
""",
    "produtos.csv": """\
Id Produto,Nome Produto,Categoria,Marca,Preço Unit.,Custo Unit.
10,Teclado,Periféricos,Logi,"100.,5",50.0
20,Monitor,Telas,Acme,"2278.,8",1500
30,Cabo,Periféricos,Acme,10,invalido
""",
    "lojas.csv": """\
Cadastro,,,
,,,
Exportado em 2024,,,
" Id Loja ",Cidade,Estado,Pais
1,Recife,PE,Brasil
Id Loja,Cidade,Estado,Pais
2,,," "
,,,
1,Olinda,PE,Brasil
""",
    "vendas 2022.csv": f"""\
{SALES_HEADER}
2022-01-10,1,10,1,2,0,"100.,5"
2022-01-10,7,20,2,1,,2278.80
2022-03-05,1,10,1,4,1,100
2022-04-02,3,30,2,1,1,10
2022-07-01,3,30,1,2.9,0,10
""",
    "vendas 2024.csv": """\
Id Cliente,Data Venda,Id Produto,Id Loja,Qtd. Vendida,Qtd. Devolvida,Preco Unitario
7,2024-02-29,10,1,1,2,100
1,2024-03-01,10,2,3,0,"1,5"
99,2024-12-25,10,1,1,0,100
1,sem data,10,1,1,0,100
""",
}


def write_exports(directory, exports=EXPORTS):
    Path(directory).mkdir(parents=True, exist_ok=True)
    for name, text in exports.items():
        (Path(directory) / name).write_bytes(text.encode())
    return str(directory)
